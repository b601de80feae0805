"""DataFrame-level building blocks shared by the jobs in ``claimlens.plans``."""
