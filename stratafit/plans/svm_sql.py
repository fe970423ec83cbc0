"""DuckDB SQL equivalent of the kernel features job."""

from stratafit.plans.neighbors_sql import VECTOR_CTES

KERNEL_FEATURES = f"""
WITH {VECTOR_CTES},
examples AS (FROM vectors WHERE task = 'subjectivity'),
landmarks AS (FROM examples WHERE split = 'train' ORDER BY md5('42:sample:' || text_id) LIMIT 20),
scale AS (
    SELECT if(var_pop(x) > 0, 1 / (41 * var_pop(x)), 1) AS gamma
    FROM (SELECT unnest(v) AS x FROM examples WHERE split = 'train')
)
SELECT a.text_id, b.text_id AS landmark_id, gamma,
       (gamma * list_dot_product(a.v, b.v) + 1) ** 5 AS poly,
       tanh(gamma * list_dot_product(a.v, b.v)) AS sigmoid,
       exp(-gamma * list_distance(a.v, b.v) ** 2) AS rbf
FROM examples a, landmarks b, scale
"""
