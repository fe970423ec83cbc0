"""DuckDB reference query for the final output of the scoring stream."""

from stratafit.plans.stored_models_sql import STORED_NETWORK_PREDICT

ARTICLE_SCORES = f"""
SELECT network_id, text_id, if(score IS NULL, 'incomplete', 'scored') AS status, score, prediction
FROM (SELECT network_id, text_id FROM networks, articles)
LEFT JOIN ({STORED_NETWORK_PREDICT}) USING (network_id, text_id)
"""
