"""Column names and types of the input tables."""

from __future__ import annotations

from collections.abc import Mapping

# Per-article counts in schema order: part-of-speech tags, then grammar, punctuation and semantics.
COUNT_COLUMNS = tuple("""
    cc cd dt ex fw ins jj jjr jjs ls md nn nnp nnps nns pdt pos prp prp_poss rb rbr rbs rp sym
    tos uh vb vbd vbg vbn vbp vbz wdt wp wp_poss wrb
    baseform quotes questionmarks exclamationmarks fullstops commas semicolon colon ellipsis
    pronouns1st pronouns2nd pronouns3rd compsupadjadv past imperative present3rd present1st2nd
    semanticobjscore semanticsubjscore
    """.split())

# CSV headers that differ from the column name by more than case.
CSV_HEADERS = {"text_id": "TextID", "prp_poss": "PRP$", "wp_poss": "WP$"}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "articles": {
        "text_id": "bigint",
        "url": "string",
        "label": "string",
        "totalwordscount": "bigint",
        **dict.fromkeys(COUNT_COLUMNS, "bigint"),
        "sentence1st": "int",
        "sentencelast": "int",
        "txtcomplexity": "double",
    },
    "article_files": {
        "file_id": "bigint",
        "sent_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "model_scores": {
        "score_id": "bigint",
        "model_id": "bigint",
        "fold": "int",
        "side": "string",
        "text_id": "bigint",
        "label": "int",
        "score": "double",
        "margin": "double",
        "scored_at": "timestamp_ntz",
    },
    "fold_scores": {
        "result_id": "bigint",
        "sweep_id": "bigint",
        "family": "string",
        "fold": "int",
        "ccp_alpha": "double",
        "layer_sizes": "array<int>",
        "n_estimators": "int",
        "degree": "int",
        "coef": "double",
        "k": "int",
        "weights": "string",
        "distance": "string",
        "train_score": "double",
        "test_score": "double",
        "finished_at": "timestamp_ntz",
    },
    "grid_results": {
        "search_id": "bigint",
        "param_n_estimators": "int",
        "param_learning_rate": "double",
        "param_subsample": "double",
        "mean_test_roc": "double",
        "mean_train_roc": "double",
    },
    "search_runs": {
        "run_id": "bigint",
        "study_id": "bigint",
        "problem": "string",
        "algorithm": "string",
        "setting": "string",
        "run_time": "double",
        "curve": "array<struct<fitness:double,evaluations:double>>",
    },
    "graph_edges": {"src": "bigint", "dst": "bigint"},
    "node_colors": {"node_id": "bigint", "coloring_id": "bigint", "color": "string"},
    "reviews": {
        "review_id": "bigint",
        "product_id": "bigint",
        "rating": "int",
        "review_text": "string",
    },
    "tree_nodes": {
        "node_id": "bigint",
        "tree_id": "bigint",
        "left_id": "bigint",
        "right_id": "bigint",
        "feature": "string",
        "threshold": "double",
        "n_neg": "bigint",
        "n_pos": "bigint",
    },
    "networks": {
        "network_id": "bigint",
        "activation": "string",
        "layer_sizes": "array<int>",
        "word_center": "double",
        "word_spread": "double",
        "weights": "array<double>",
    },
}


def get_csv_header(column: str) -> str:
    """Return the lowercase CSV header for a column."""
    return CSV_HEADERS.get(column, column).lower()


def to_ddl(schema: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
