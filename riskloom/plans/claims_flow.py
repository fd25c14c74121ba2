"""End-to-end batch claims pipeline, from raw files to one assessment per open claim."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.models import claim_outcomes
from riskloom.operators.versions import newest
from riskloom.plans.claim_handling import fraud_signals, triage_claims
from riskloom.session import resolve_output_dir, run_concurrently
from riskloom.sources.stages import Stages
from riskloom.sources.tables import CLAIMS, LABS, PROVIDERS, RISK

REFERRAL_THRESHOLD = 0.5


def claims_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = claim_outcomes.DEFAULT_SPLIT_TIME,
    run: str = "first",
) -> DataFrame:
    """Load the claim files, compute fraud signals, train the referral and reserve models, and assess each open claim.

    The models are trained on claims filed before ``split``. Rerunning with the same ``output`` and ``run``
    skips completed stages; a new ``run`` name recomputes all of them.
    """
    stages = Stages(spark, resolve_output_dir(spark, "claims-flow", output), run)
    tables = (CLAIMS, RISK, PROVIDERS, LABS)
    claims, risk, providers, labs = run_concurrently(
        spark, lambda t: stages.load(t, t.read(spark, data_dir)), tables
    )
    signals = stages.table(
        "fraud_signals", partial(fraud_signals, claims, risk, providers)
    )
    examples = stages.table(
        "examples", partial(claim_outcomes.claims_at_filing, claims, providers)
    )
    referral_model = stages.model(
        "referral_model", partial(claim_outcomes.fit_referrals, examples, split)
    )
    reserve_model = stages.model(
        "reserve_model", partial(claim_outcomes.fit_reserves, examples, split)
    )

    def assess_open_claims() -> DataFrame:
        triaged = triage_claims(
            newest(claims, [CLAIMS.key]),
            newest(labs, [LABS.key]),
            newest(providers, [PROVIDERS.key]),
        )
        return (
            triaged.select("claim_id", "customer_id", "priority")
            .join(signals.select("claim_id", "signal_count"), "claim_id")
            .join(examples, "claim_id")
            .transform(claim_outcomes.with_reserve, reserve_model)
            .transform(claim_outcomes.with_referral_probability, referral_model)
            .select(
                "claim_id",
                "customer_id",
                "claim_amount_requested",
                "priority",
                "signal_count",
                "predicted_reserve",
                "referral_probability",
                (col("referral_probability") >= REFERRAL_THRESHOLD).alias(
                    "siu_recommended"
                ),
            )
        )

    return stages.table("assessments", assess_open_claims)


JOBS = (claims_end_to_end,)
