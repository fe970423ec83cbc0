import hashlib

import numpy as np

from stratafit.operators import splits
from stratafit.operators.splits import FIT
from tests.builders import make_fold_roles, make_noisy_dataset, make_resampling


def test_stage_cutoff_scan_computes_each_hash_once(spark, monkeypatch):
    original_find_cutoffs = splits.find_cutoffs
    query_plans = []

    def spy_find_cutoffs(keys_df, get_ranks):
        query_plans.append(keys_df._jdf.queryExecution().optimizedPlan().toString())
        return original_find_cutoffs(keys_df, get_ranks)

    monkeypatch.setattr(splits, "find_cutoffs", spy_find_cutoffs)
    resampling = make_resampling(
        spark, *make_noisy_dataset(60), make_fold_roles(60)[:, :1]
    )
    rows = splits.with_stage_samples(resampling, 3, 40).rows.collect()
    assert [plan.count("md5(") for plan in query_plans] == [1]
    train_ids = [row.text_id for row in rows if row.roles[0] == FIT]
    for stage in (1, 2, 3):
        sorted_ids = sorted(
            train_ids,
            key=lambda text_id: hashlib.md5(
                f"42:stage{stage}:{text_id}".encode()
            ).digest(),
        )
        assert {row.text_id for row in rows if row.roles[stage] == FIT} == set(
            sorted_ids[:16]
        )
