"""Key-based upserts and deletes that rewrite only the affected partitions of a table."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimsflow.operators.joins import key_bytes_sql
from claimsflow.operators.sieve import KeySet
from claimsflow.session import checkpoint_with_metrics
from claimsflow.sources.table import Table


@dataclass(frozen=True)
class PartitionRewrite:
    """A plan to delete ``removed_keys`` from a table and insert the ``added`` rows.

    Partitions are identified by ``Table.partition_name``. ``rewritten`` must include every
    partition containing a removed key. Rows added to any other partition are appended.
    ``entered`` lists all partitions that receive added rows.
    """

    table: Table
    rewritten: Collection[str]
    entered: Collection[str]
    removed_keys: KeySet
    added: DataFrame

    def apply(self) -> int:
        """Overwrite ``rewritten`` in one commit, append the rest and return the written row count."""
        if not (self.rewritten or self.entered):
            return 0
        rows_written = 0
        is_rewritten = self.table.in_partitions(self.rewritten)
        with self.table.bulk_write(self.added) as (table, added_df):
            if self.rewritten:
                output_df = added_df.where(is_rewritten)
                if table.exists():
                    # Retained rows are read partition by partition, so they need no shuffle.
                    existing_df = table.read().where(is_rewritten)
                    output_df = self.removed_keys.rows_outside(existing_df).unionByName(
                        output_df
                    )
                rows_written += table.replace_named(output_df, self.rewritten)["rows"]
            if set(self.entered) - set(self.rewritten):
                rows_written += table.append(added_df.where(~is_rewritten))["rows"]
        return rows_written


def upsert(table: Table, df: DataFrame, key: str, delete_if: str = "false") -> None:
    """Upsert ``df`` into ``table``, matching on ``key`` across all partitions.

    Rows matching the SQL predicate ``delete_if`` are treated as deletes.
    """
    partition_sql = table.partition_name()
    df, metrics = checkpoint_with_metrics(
        df,
        entered=f"collect_set(IF({delete_if}, NULL, {partition_sql}))",
        size=key_bytes_sql(key),
    )
    keys = KeySet(df.select(key), metrics["size"])
    matched_partitions = []
    if metrics["size"] and table.exists():
        partitions_df = keys.rows_in(table.read()).selectExpr(partition_sql).distinct()
        matched_partitions = [name for (name,) in partitions_df.collect()]
    added_df = df.where(f"NOT ({delete_if})").selectExpr(*table.schema.names)
    PartitionRewrite(
        table, matched_partitions, metrics["entered"], keys, added_df
    ).apply()
