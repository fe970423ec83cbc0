"""Exact, deterministic splits and samples of labelled rows.

Inputs have the columns ``task``, ``text_id`` (unique per task) and ``target``; other columns are
passed through. Each task is split independently. The rows are never sorted or shuffled, and
results do not depend on their order or partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    posexplode_outer,
    when,
)

from stratafit.execution import create_local_df
from stratafit.operators.draws import (
    DEFAULT_SEED,
    GroupKey,
    GroupSizes,
    sampling_key,
    find_cutoffs,
)

# A row's role in a split. Validation rows count as fit rows but are only used for early stopping.
UNUSED, FIT, VALIDATE, TEST = range(4)

TEST_PERCENTS = tuple(range(10, 55, 5))


@dataclass(frozen=True)
class Split:
    """Metadata for one split of a task: its index in ``roles``, its labels and its row counts."""

    task: str
    index: int
    labels: Mapping[str, int]
    n_fit: int
    n_test: int


@dataclass(frozen=True)
class Resampling:
    """Multiple splits of one table. Each row appears once; ``roles`` holds its role per split."""

    rows: DataFrame
    splits: Sequence[Split]

    @property
    def n_rows(self) -> int:
        """The row count of each task's largest split, summed over all tasks."""
        max_rows_by_task = defaultdict(int)
        for split in self.splits:
            max_rows_by_task[split.task] = max(
                max_rows_by_task[split.task], split.n_fit + split.n_test
            )
        return sum(max_rows_by_task.values())

    @property
    def n_features(self) -> int:
        """The length of the ``features`` vectors, or 0 if there are no rows."""
        return (self.rows.select(F.size("features")).first() or [0])[0]

    @property
    def fit_sizes(self) -> dict[str, int]:
        """The maximum number of fit rows in any split, by task."""
        return {
            split.task: split.n_fit
            for split in sorted(self.splits, key=lambda s: s.n_fit)
        }

    def assignments(self, *labels: str) -> DataFrame:
        """Explode each row into one row per split that uses it, adding ``side`` and the labels."""
        split_labels_df = create_local_df(
            self.rows.sparkSession,
            [
                (s.task, s.index, *(s.labels[name] for name in labels))
                for s in self.splits
            ],
            ", ".join(
                ["task string", "split_index int", *(f"{name} int" for name in labels)]
            ),
        )
        return (
            self.rows.select(
                "*", posexplode_outer("roles").alias("split_index", "role")
            )
            .filter(col("role") != UNUSED)
            .join(broadcast(split_labels_df), ["task", "split_index"])
            .withColumn("side", when(col("role") == TEST, "test").otherwise("fit"))
            .drop("roles", "role", "split_index")
        )


def allocate_class_quotas(
    class_sizes: Mapping[int, int], percent: int
) -> dict[int, int]:
    """Allocate ``percent`` of the rows, rounded up, to classes by the largest remainder method.

    Ties go to the smaller class label. Integer arithmetic keeps the result exact at any size.
    """
    total = sum(class_sizes.values())
    sample_size = -(-total * percent // 100)
    quotas = {label: sample_size * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        quotas, key=lambda label: (-(sample_size * class_sizes[label] % total), label)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_holdout(
    rows: DataFrame, percent: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: ``holdout`` for a stratified ``percent`` of each task, otherwise ``train``."""
    sample_key = sampling_key("holdout", seed)
    cutoffs = find_cutoffs(
        rows.select("task", "target", sample_key.alias("draw")),
        lambda sizes: _compute_quotas(sizes, [percent]),
    )
    split = when(sample_key <= col("cutoffs")[0], "holdout").otherwise("train")
    return (
        _with_class_cutoffs(rows, cutoffs.keys)
        .withColumn("split", split)
        .drop("cutoffs")
    )


def filter_train_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("split = 'train'")


def filter_holdout_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("split = 'holdout'")


def holdout_split(rows: DataFrame) -> Resampling:
    """Build one split per task that fits on all ``train`` rows and tests on ``holdout`` rows."""
    sizes_df = rows.groupBy("task").agg(
        expr("count_if(split = 'train')"), expr("count_if(split = 'holdout')")
    )
    splits = [
        Split(task, 0, {}, n_fit, n_test)
        for task, n_fit, n_test in sorted(sizes_df.collect())
    ]
    return Resampling(
        rows.select("*", _build_roles_column(1, f"if(split = 'train', {FIT}, {TEST})")),
        splits,
    )


def stratified_folds(
    rows: DataFrame, n_folds: int = 5, seed: int = DEFAULT_SEED, order: str = "fold"
) -> Resampling:
    """Build stratified k-fold cross-validation splits.

    Each class is divided into consecutive blocks of near-equal size, larger blocks first. Each
    fold tests on its own block and fits on the others. Empty folds are omitted.
    """

    def get_fold_boundaries(size: int) -> list[int]:
        return [
            fold * (size // n_folds) + min(fold, size % n_folds)
            for fold in range(n_folds + 1)
        ]

    keyed_df = rows.withColumn("draw", sampling_key(order, seed))
    cutoffs = find_cutoffs(
        keyed_df.select("task", "target", "draw"),
        lambda sizes: {
            group: get_fold_boundaries(size) for group, size in sizes.items()
        },
    )
    roles = _build_roles_column(
        n_folds, f"if(draw > cutoffs[i] AND draw <= cutoffs[i + 1], {TEST}, {FIT})"
    )
    splits = []
    for (task,), class_sizes in _group_class_sizes(cutoffs.sizes).items():
        boundaries = [
            sum(offsets)
            for offsets in zip(*map(get_fold_boundaries, class_sizes.values()))
        ]
        for index in range(n_folds):
            if n_test := boundaries[index + 1] - boundaries[index]:
                splits.append(
                    Split(
                        task,
                        index,
                        {"fold": index + 1},
                        boundaries[-1] - n_test,
                        n_test,
                    )
                )
    return Resampling(
        _with_class_cutoffs(keyed_df, cutoffs.keys).select(*rows.columns, roles), splits
    )


def repeated_splits(
    rows: DataFrame,
    test_percents: Sequence[int] = TEST_PERCENTS,
    n_repeats: int = 5,
    seed: int = DEFAULT_SEED,
) -> Resampling:
    """Build stratified splits at each test size, for ``n_repeats`` independent sampling orders."""
    sample_keys = array(
        *(sampling_key(f"repeat{repeat + 1}", seed) for repeat in range(n_repeats))
    )
    keyed_df = rows.withColumn("draws", sample_keys)
    exploded_df = keyed_df.select(
        "task", "target", posexplode_outer("draws").alias("repeat", "draw")
    )
    cutoffs = find_cutoffs(
        exploded_df.select("task", "repeat", "target", "draw"),
        lambda sizes: _compute_quotas(sizes, test_percents),
    )
    split_params = [
        (repeat, percent) for repeat in range(n_repeats) for percent in test_percents
    ]
    key_expr = f"draws[int(i DIV {len(test_percents)})]"
    roles = _build_roles_column(
        len(split_params), f"if({key_expr} <= cutoffs[i], {TEST}, {FIT})"
    )
    totals = {
        task: sum(sizes.values())
        for (task, _), sizes in _group_class_sizes(cutoffs.sizes).items()
    }
    splits = []
    for task, total in totals.items():
        for index, (repeat, percent) in enumerate(split_params):
            n_test = -(-total * percent // 100)
            labels = {"repeat_no": repeat + 1, "test_percent": percent}
            splits.append(Split(task, index, labels, total - n_test, n_test))
    joined_df = _with_class_cutoffs(
        keyed_df, _concat_cutoffs(cutoffs.keys, n_repeats, len(test_percents))
    )
    return Resampling(joined_df.select(*rows.columns, roles), splits)


def sample_train_splits(
    rows: DataFrame, percents: Sequence[int], seed: int = DEFAULT_SEED
) -> Resampling:
    """Build splits that fit on a sample of the ``train`` rows and test on the ``holdout`` rows.

    Sizes are rounded half to even. Samples are not stratified, and each is a subset of the larger
    ones.
    """

    def get_sample_sizes(size: int) -> list[int]:
        return [round(Fraction(size * percent, 100)) for percent in percents]

    keyed_df = rows.withColumn("draw", sampling_key("sample", seed))
    cutoffs = find_cutoffs(
        keyed_df.select("task", "split", "draw"),
        lambda sizes: {
            g: get_sample_sizes(n if g[1] == "train" else 0) for g, n in sizes.items()
        },
    )
    train_role_expr = f"if(draw <= cutoffs[i], {FIT}, {UNUSED})"
    roles = _build_roles_column(
        len(percents), f"if(split = 'holdout', {TEST}, {train_role_expr})"
    )
    splits = []
    for task in sorted({task for task, _ in cutoffs.sizes}):
        n_train, n_test = (
            cutoffs.sizes.get((task, side), 0) for side in ("train", "holdout")
        )
        for index, n_fit in enumerate(get_sample_sizes(n_train)):
            splits.append(
                Split(task, index, {"sample_percent": percents[index]}, n_fit, n_test)
            )
    joined_df = _with_cutoffs(keyed_df, cutoffs.keys, "task string, split string")
    return Resampling(joined_df.select(*rows.columns, roles), splits)


def with_validation_splits(
    resampling: Resampling, percents: Sequence[int], seed: int = DEFAULT_SEED
) -> Resampling:
    """Repeat each split per percent, using that stratified share of its fit rows for validation.

    Models without early stopping treat validation rows as ordinary fit rows.
    """
    n_splits = max((split.index for split in resampling.splits), default=0) + 1
    keyed_df = resampling.rows.withColumn("draw", sampling_key("validation", seed))
    fit_keys_df = (
        keyed_df.select(
            "task", "target", "draw", posexplode_outer("roles").alias("index", "role")
        )
        .filter(col("role") == FIT)
        .select("task", "index", "target", "draw")
    )
    cutoffs = find_cutoffs(fit_keys_df, lambda sizes: _compute_quotas(sizes, percents))
    base_role_expr = f"roles[int(i DIV {len(percents)})]"
    role_expr = f"if({base_role_expr} = {FIT} AND draw <= cutoffs[i], {VALIDATE}, {base_role_expr})"
    roles = _build_roles_column(n_splits * len(percents), role_expr)
    splits = [
        replace(
            split,
            index=split.index * len(percents) + offset,
            labels={**split.labels, "validation_percent": percent},
        )
        for split in resampling.splits
        for offset, percent in enumerate(percents)
    ]
    joined_df = _with_class_cutoffs(
        keyed_df, _concat_cutoffs(cutoffs.keys, n_splits, len(percents))
    )
    return Resampling(
        joined_df.withColumn("roles", roles).select(*resampling.rows.columns), splits
    )


def with_stage_samples(
    resampling: Resampling, n_stages: int, percent: int, seed: int = DEFAULT_SEED
) -> Resampling:
    """Append one role per training stage to the ``roles`` of a single-split resampling.

    Stage n fits on the first ``percent`` of the fit rows, rounded down, ordered by the sampling
    key ``stage<n>``.
    """
    hash_input_expr = f"concat('{seed}:stage', stage, ':', text_id)"
    sample_keys = expr(
        f"transform(sequence(1, {n_stages}), stage -> md5({hash_input_expr}))"
    )
    keyed_df = resampling.rows.withColumn(
        "draws", when(col("roles")[0] == FIT, sample_keys)
    )
    # Exploding ``draws`` directly would make Spark evaluate it twice more to check it is non-empty.
    stages = explode(expr(f"sequence(1, {n_stages})"))
    exploded_df = resampling.rows.filter(col("roles")[0] == FIT).withColumn(
        "stage", stages
    )
    cutoffs = find_cutoffs(
        exploded_df.selectExpr("task", "stage", f"md5({hash_input_expr}) AS draw"),
        lambda sizes: {group: [size * percent // 100] for group, size in sizes.items()},
    )
    cutoff_keys = {
        (task,): [
            cutoffs.keys.get((task, stage + 1), [""])[0] for stage in range(n_stages)
        ]
        for task in resampling.fit_sizes
    }
    stage_role_expr = f"if(draws[i - 1] <= cutoffs[i - 1], {FIT}, {UNUSED})"
    roles = _build_roles_column(n_stages + 1, f"if(i = 0, roles[0], {stage_role_expr})")
    joined_df = _with_cutoffs(keyed_df, cutoff_keys, "task string").withColumn(
        "roles", roles
    )
    return replace(resampling, rows=joined_df.select(*resampling.rows.columns))


def _group_class_sizes(sizes: GroupSizes) -> dict[GroupKey, dict[int, int]]:
    """Convert sizes keyed by ``(*group, label)`` to ``{group: {label: size}}``."""
    sizes_by_group = defaultdict(dict)
    for (*group, label), size in sorted(sizes.items()):
        sizes_by_group[tuple(group)][label] = size
    return sizes_by_group


def _compute_quotas(
    sizes: GroupSizes, percents: Sequence[int]
) -> dict[GroupKey, list[int]]:
    return {
        (*group, label): [
            allocate_class_quotas(class_sizes, percent)[label] for percent in percents
        ]
        for group, class_sizes in _group_class_sizes(sizes).items()
        for label in class_sizes
    }


def _concat_cutoffs(
    cutoff_keys: Mapping[GroupKey, list[str]], n_lists: int, length: int
) -> dict[GroupKey, list]:
    """Concatenate cutoff lists keyed by (task, index, class) into one list per task and class."""
    empty_cutoffs = [""] * length
    return {
        (task, label): [
            key
            for n in range(n_lists)
            for key in cutoff_keys.get((task, n, label), empty_cutoffs)
        ]
        for task, _, label in cutoff_keys
    }


def _build_roles_column(n_splits: int, role_expr: str) -> Column:
    """Build the ``roles`` array column from a SQL expression for a row's role in split ``i``."""
    return expr(
        f"transform(sequence(0, {n_splits - 1}), i -> tinyint({role_expr})) AS roles"
    )


def _with_class_cutoffs(
    rows: DataFrame, cutoff_keys: Mapping[GroupKey, list[str]]
) -> DataFrame:
    return _with_cutoffs(rows, cutoff_keys, "task string, target int")


def _with_cutoffs(
    rows: DataFrame, cutoff_keys: Mapping[GroupKey, list[str]], group_schema: str
) -> DataFrame:
    records = [(*group, cutoffs) for group, cutoffs in cutoff_keys.items()]
    cutoffs_df = create_local_df(
        rows.sparkSession, records, f"{group_schema}, cutoffs array<string>"
    )
    return rows.join(broadcast(cutoffs_df), cutoffs_df.columns[:-1])
