"""Ledger queries over a data directory containing the ``coin_transactions`` table."""

from pyspark.sql import DataFrame, SparkSession
from rillway.plans.lineage import new_temp_path
from rillway.sources.tables import load_table

TRANSACTION_SUMMARIES_SQL = """
SELECT transaction_id, timestamp_ms, block_id, previous_block,
       coalesce(len(inputs), 0)::INT AS num_inputs, coalesce(len(outputs), 0)::INT AS num_outputs,
       coalesce(list_sum([o.output_satoshis FOR o IN outputs]), 0)::BIGINT AS sum_output
FROM coin_transactions
"""


TRANSACTION_METRICS_SQL = f"""
WITH summaries AS ({TRANSACTION_SUMMARIES_SQL}), observed(metric, value) AS (
    SELECT unnest(['txns', 'inputs_per_txn', 'outputs_per_txn', 'output_amts', 'txn_amts']), NULL::BIGINT
    UNION ALL SELECT 'txns', 1 FROM summaries
    UNION ALL SELECT 'inputs_per_txn', num_inputs FROM summaries
    UNION ALL SELECT 'outputs_per_txn', num_outputs FROM summaries
    UNION ALL SELECT 'txn_amts', sum_output FROM summaries
    UNION ALL SELECT 'output_amts', unnest([coalesce(o.output_satoshis, 0) FOR o IN outputs]) FROM coin_transactions
)
SELECT metric, count(value) AS observations, coalesce(sum(value), 0)::BIGINT AS total,
       min(value) AS smallest, max(value) AS largest
FROM observed
GROUP BY ALL
"""


ADDRESS_TOTALS_SQL = """
WITH once AS (SELECT DISTINCT * FROM coin_transactions)
SELECT address, count(*) FILTER (NOT paid) AS times_in, count(*) FILTER (paid) AS times_out,
       coalesce(sum(amount), 0)::BIGINT AS received, count(DISTINCT transaction_id) AS transactions
FROM (
    SELECT transaction_id, unnest(inputs).input_address AS address, false AS paid, 0 AS amount FROM once
    UNION ALL SELECT transaction_id, unnest(outputs).output_address, true, unnest(outputs).output_satoshis FROM once
)
WHERE address IS NOT NULL
GROUP BY ALL
"""
