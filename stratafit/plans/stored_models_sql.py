"""DuckDB SQL equivalents of the stored-model scoring jobs."""

from stratafit.operators.features import FEATURE_SOURCE_COLUMNS, MODEL_COUNT_COLUMNS
from stratafit.plans.articles_sql import IS_COMPLETE, SUBJECTIVITY_LABEL_EXPR

_NORMALIZED_COUNTS = ", ".join(
    f"{name} / totalwordscount" for name in MODEL_COUNT_COLUMNS
)

STORED_NETWORK_PREDICT = f"""
WITH RECURSIVE layers AS (
    SELECT network_id, text_id, 0 AS depth, 0::BIGINT AS used,
           [{_NORMALIZED_COUNTS}, (totalwordscount - word_center) / word_spread, sentence1st, sentencelast] AS x
    FROM networks, articles WHERE {IS_COMPLETE}
    UNION ALL
    SELECT network_id, text_id, depth + 1, used + (len(x) + 1) * width, [
        if(activation = 'tanh' AND depth < len(layer_sizes), tanh(z), 1 / (1 + exp(-z)))
        FOR z IN [
            list_dot_product(x || [1.0], weights[used + unit : used + (len(x) + 1) * width : width])
            FOR unit IN range(1, width + 1)
        ]
    ]
    FROM (
        SELECT *, coalesce(layer_sizes[depth + 1], 1) AS width
        FROM layers JOIN networks USING (network_id) WHERE depth <= len(layer_sizes)
    )
)
SELECT network_id, text_id, x[1] AS score, (x[1] > 0.5)::INT AS prediction
FROM layers JOIN networks USING (network_id) WHERE depth = len(layer_sizes) + 1
"""

NETWORK_POPULATION_LOSS = f"""
SELECT *, row_number() OVER (ORDER BY round(loss, 9), network_id)::INT AS loss_rank
FROM (
    SELECT network_id, count(*) AS n,
           avg(-ln(greatest(if(target = 1, score, 1 - score), 1e-15))) AS loss,
           avg((prediction = target)::INT) AS accuracy
    FROM ({STORED_NETWORK_PREDICT})
    JOIN (SELECT text_id, {SUBJECTIVITY_LABEL_EXPR} AS target FROM articles) USING (text_id)
    WHERE target IS NOT NULL GROUP BY network_id
)
"""

STORED_TREE_PREDICT = f"""
WITH RECURSIVE nodes AS (
    SELECT *, left_id + right_id + threshold IS NOT NULL AND feature IS NOT NULL AS splits
    FROM tree_nodes
),
roots AS (
    SELECT tree_id, first(node_id ORDER BY n_neg + n_pos DESC, node_id) AS node_id
    FROM nodes n
    WHERE NOT EXISTS (FROM nodes p WHERE n.node_id = p.left_id OR n.node_id = p.right_id)
    GROUP BY tree_id
),
walks AS (
    SELECT node_id, text_id, [{_NORMALIZED_COUNTS}, totalwordscount, sentence1st, sentencelast] AS x
    FROM roots, articles WHERE {IS_COMPLETE}
    UNION ALL
    SELECT if(x[list_position({list(FEATURE_SOURCE_COLUMNS)}, feature)] <= threshold, left_id, right_id),
           text_id, x
    FROM walks JOIN nodes USING (node_id) WHERE splits
)
SELECT tree_id, text_id, node_id AS leaf_id, n_pos / (n_neg + n_pos) AS score,
       (score > 0.5)::INT AS prediction
FROM walks JOIN nodes USING (node_id) WHERE NOT splits
"""
