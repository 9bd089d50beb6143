"""Keep the persistent node table current from the change feed as a stream.

The bulk state is loaded once; every micro-batch is upserted into the table
under its batch id (see geozones.plans.node_state), which makes a replayed batch
harmless.  Late messages are applied like any other: the winner rule decides by
version, not by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geozones.plans import node_state
from geozones.streaming.change_feed import read_change_stream


def start_node_state_stream(
    spark: SparkSession,
    elements: DataFrame,
    source_dir: str,
    table: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process every landed change file available now, then stop; rerun to resume."""
    node_state.initialise(spark, elements, table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        node_state.upsert(spark, batch, table, batch_id)

    return (
        read_change_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
