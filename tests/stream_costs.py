"""Helpers for measuring the cost of processing a small micro-batch against a large stored table."""

from pyspark.sql import functions as F

from lotlens.operators.joins import BROADCAST_LIMIT_SETTING
from tests.support import measured_work, settings, make_table

N_STORED = 30_000


def replicate_row(spark, table_name, row, **column_exprs):
    """Return ``N_STORED`` copies of a row, overriding columns with SQL expressions over the sequence number ``id``."""
    replicated_df = make_table(spark, table_name, [row]).selectExpr(
        "*", f"explode(sequence(1L, {N_STORED})) AS id"
    )
    return (
        replicated_df.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        )
        .drop("id")
        .coalesce(1)
    )


def measure_batch_cost(spark, job, batch, batch_id):
    """Return the number of rows read and shuffled by one micro-batch, with broadcasts capped at the batch size."""
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        BROADCAST_LIMIT_SETTING: len(batch),
    }
    with settings(spark, broadcast_conf), measured_work(spark) as metrics:
        job.apply_batch(make_table(spark, job.source_table, batch), batch_id)
    return metrics.n_read, metrics.n_shuffled
