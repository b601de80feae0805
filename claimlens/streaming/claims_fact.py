"""The claims fact kept current from the change feed, without a full rebuild.

A maximum can't be lowered from itself when its row is deleted, so the fact follows the merge
target, which keeps the rows. Target and fact are dealt to buckets by the fact's key; after each
batch only the buckets that the batch touched are aggregated again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans.models import FACT_COLUMNS, claim_measures
from claimlens.plans.published import published_marts
from claimlens.session import run_folder
from claimlens.sources.tables import table_path
from claimlens.streaming.buckets import BucketedTable
from claimlens.streaming.claims_merge import FACT_KEY, ClaimsMerge

_STAGED = {
    "beneficiary_day_svcs": "beneficiary_day_services",
    "avg_medicare_allowed": "avg_medicare_allowed_amount",
    "avg_medicare_stdz": "avg_medicare_standardized_amount",
}


def target_measures(target: DataFrame) -> DataFrame:
    """Fact measures over rows of the merge target, by the rules of the full build."""
    return claim_measures(target.withColumnsRenamed(_STAGED))


class ClaimsFact(ClaimsMerge):
    """The merge job, which also keeps the fact measures of its target."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        super().__init__(spark, root, buckets)
        self.measures = BucketedTable(spark, f"{self.root}/fact", target_measures(self.target()).schema, FACT_KEY, buckets)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> list[int]:
        touched = super().apply_batch(batch, batch_id)
        rows = self.table.read(batch_id + 1, touched)
        self.measures.write(target_measures(rows), batch_id, touched)
        return touched

    def fact(self, providers: DataFrame) -> DataFrame:
        """The fact after the last batch; ``providers`` gives each provider's state."""
        states = providers.select("provider_npi", "state_abbr")
        return self.measures.read().join(states, "provider_npi", "left").select(*FACT_COLUMNS)


def claims_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the change table (on demand) and return the claims fact."""
    job = ClaimsFact(spark, run_folder(spark, "claims_fact"))
    job.run(table_path(data_dir, "claim_changes"), once=True)
    return job.fact(published_marts(spark, data_dir).dim_providers)
