"""One job per analysis: read the tables under ``location``, apply the canonical
one-row-per-key views and run the operator. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthkit.operators import (approx, drivers, events, experiments, export, features, funnels, models, quality,
                                 reporting, retention, revenue, rollups)
from growthkit.plans.storage import job_root, write_snapshot
from growthkit.sources import load_tables

AS_OF = "2026-04-30"
FALLBACK_TIME = 1777593600  # 2026-05-01 00:00:00 UTC, the day after the data span


def _t(spark: SparkSession, location: str):
    return load_tables(spark, location)


# Funnels
def onboarding_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Users at five onboarding steps per product, with step-to-step and overall conversion."""
    t = _t(spark, location)
    return funnels.onboarding_funnel(t.users("product", "segment", "d7_retained", "d30_retained"), t.event_log)


def variant_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Onboarding funnel per experiment arm with the two activation rates."""
    t = _t(spark, location)
    return funnels.variant_funnel(t.users("ab_variant", "activated"), t.event_log)


def time_to_activate(spark: SparkSession, location: str) -> DataFrame:
    """Minutes from midnight of the signup date to the first message step."""
    t = _t(spark, location)
    return funnels.time_to_activate(t.users("product", "ab_variant", "signup_date", "activated"), t.event_log)


def time_to_activate_exact(spark: SparkSession, location: str) -> DataFrame:
    """Time to activation with exact discrete percentiles, for reproducible comparisons."""
    t = _t(spark, location)
    return funnels.time_to_activate(t.users("product", "ab_variant", "signup_date", "activated"), t.event_log, exact=True)


def event_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Users per product who reach account_created, then session_started, then feature_used in time order."""
    return funnels.event_funnel(_t(spark, location).event_log)


# Retention
def n_day_retention(spark: SparkSession, location: str) -> DataFrame:
    """Share of activated users returning in six day windows after their first active day, per product."""
    t = _t(spark, location)
    return retention.n_day_retention(t.users("product", "activated"), t.user_sessions)


def weekly_cohort_activity(spark: SparkSession, location: str) -> DataFrame:
    """Active users per signup week, product and week offset."""
    t = _t(spark, location)
    return retention.weekly_cohort_activity(t.users("product", "signup_date", "activated"), t.user_sessions)


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Weekly signup-cohort retention with the whole cohort as denominator."""
    t = _t(spark, location)
    return retention.cohort_retention(t.users("product", "signup_date", "activated"), t.user_sessions)


def churn_status(spark: SparkSession, location: str) -> DataFrame:
    """Classify every user by days idle on 2026-04-30 and profile each class per product and segment."""
    t = _t(spark, location)
    return retention.churn_status(t.users("product", "segment"), t.user_sessions, as_of=AS_OF)


def dau_mau(spark: SparkSession, location: str) -> DataFrame:
    """Daily active users per product, their sum over the last 28 active dates, and the ratio."""
    return retention.dau_mau(_t(spark, location).user_sessions)


def rolling_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Distinct active users per product over the trailing 28 calendar days, on every date."""
    return retention.rolling_active_users(_t(spark, location).user_sessions)


def retention_curve(spark: SparkSession, location: str) -> DataFrame:
    """Share of users with a session_started event in each week after their account_created event."""
    return retention.retention_curve(_t(spark, location).event_log)


# Experiments
def ab_z_test(spark: SparkSession, location: str) -> DataFrame:
    """One row: pooled two-proportion z-test of activation between control and treatment."""
    return experiments.ab_z_test(_t(spark, location).users("ab_variant", "activated"))


def ab_secondary_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Session depth, retention and paid conversion per arm, row-weighted."""
    t = _t(spark, location)
    return experiments.ab_secondary_metrics(t.users("ab_variant", "d7_retained", "d30_retained"), t.user_sessions, t.subscriptions())


def ab_sample_size(spark: SparkSession, location: str) -> DataFrame:
    """Per arm: size, conversions, rate and the minimum detectable effect."""
    return experiments.ab_sample_size(_t(spark, location).users("ab_variant", "activated"))


def ab_guardrails(spark: SparkSession, location: str) -> DataFrame:
    """Secondary metrics per arm with each user and each session counted once."""
    t = _t(spark, location)
    return experiments.ab_guardrails(t.users("ab_variant", "d7_retained", "d30_retained"), t.user_sessions, t.subscriptions())


def experiment_readout(spark: SparkSession, location: str) -> DataFrame:
    """One decision row per arm: size, activation, detectable effect, guardrails and the z-test."""
    t = _t(spark, location)
    return experiments.experiment_readout(t.users("ab_variant", "activated", "d7_retained", "d30_retained"), t.user_sessions, t.subscriptions())


def cumulative_ab_z_by_day(spark: SparkSession, location: str) -> DataFrame:
    """The z-test recomputed for every signup date over all users signed up by then."""
    return experiments.cumulative_ab_z_by_day(_t(spark, location).users("ab_variant", "signup_date", "activated"))


def assign_weighted(spark: SparkSession, location: str) -> DataFrame:
    """Assign every user to an experiment arm by a salted hash against the ab_variant weights."""
    t = _t(spark, location)
    return experiments.assign_weighted(t.accounts, t.category_weights)


# Features
def feature_adoption(spark: SparkSession, location: str) -> DataFrame:
    """Feature-use session counts per product over active sessions."""
    return features.feature_adoption(_t(spark, location).user_sessions)


def feature_user_adoption(spark: SparkSession, location: str) -> DataFrame:
    """Share of active users per product who used each feature at least once."""
    return features.feature_user_adoption(_t(spark, location).user_sessions)


def feature_retention(spark: SparkSession, location: str) -> DataFrame:
    """D7 and D30 retention of users who ever used a feature versus those who never did."""
    t = _t(spark, location)
    return features.feature_retention(t.users("product", "d7_retained", "d30_retained"), t.user_sessions)


def feature_effect_adjusted(spark: SparkSession, location: str) -> DataFrame:
    """Retention of early feature adopters against that of similar users who didn't adopt the feature."""
    t = _t(spark, location)
    return features.feature_effect_adjusted(
        t.users("product", "segment", "plan_type", "platform", "signup_date", "d30_retained"), t.user_sessions)


def segment_profile(spark: SparkSession, location: str) -> DataFrame:
    """Unweighted means of per-user behaviour by product and segment."""
    t = _t(spark, location)
    return features.segment_profile(t.users("product", "segment", "d7_retained", "d30_retained"), t.user_sessions)


def feature_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """feature_used events (once per event_id) and distinct users per feature name and product."""
    return features.feature_breakdown(_t(spark, location).event_log)


# Revenue
def upgrade_timing(spark: SparkSession, location: str) -> DataFrame:
    """Upgrades from the free plan and their revenue by days from signup to upgrade."""
    t = _t(spark, location)
    return revenue.upgrade_timing(t.users("signup_date"), t.subscriptions())


def mrr_impact(spark: SparkSession, location: str) -> DataFrame:
    """MRR, ARPU, subscription churn and the what-if MRR gain of a conversion lift."""
    t = _t(spark, location)
    return revenue.mrr_impact(t.users("product", "activated", "d7_retained"), t.subscriptions())


def lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    """ARPU divided by the cancelled share, per product and segment."""
    t = _t(spark, location)
    return revenue.lifetime_value(t.users("product", "segment"), t.subscriptions())


def active_mrr(spark: SparkSession, location: str) -> DataFrame:
    """Revenue per product from subscriptions started by, and not cancelled by, 2026-04-30."""
    return revenue.active_mrr(_t(spark, location).subscriptions(), as_of=AS_OF)


# Reporting, dashboard datasets and the data profile
def geo_engagement(spark: SparkSession, location: str) -> DataFrame:
    """Activation, retention and conversion per country with two ranks."""
    t = _t(spark, location)
    return reporting.geo_engagement(t.users("country", "activated", "d7_retained", "d30_retained"), t.subscriptions())


def executive_kpis(spark: SparkSession, location: str) -> DataFrame:
    """One headline KPI row per product; each table grouped by its own product."""
    t = _t(spark, location)
    return reporting.executive_kpis(t.users("product", "segment", "activated", "d7_retained", "d30_retained"), t.user_sessions, t.subscriptions())


def kpi_scorecards(spark: SparkSession, location: str) -> DataFrame:
    """One row: all users and the activated, D7 and D30 retained counts."""
    return reporting.kpi_scorecards(_t(spark, location).users("activated", "d7_retained", "d30_retained"))


def users_by_product(spark: SparkSession, location: str) -> DataFrame:
    """Users (distinct user ids) per product."""
    return reporting.users_by_product(_t(spark, location).accounts)


def flag_rates_by_product(spark: SparkSession, location: str) -> DataFrame:
    """Share of each product's users with each flag, as fractions to 3 decimals."""
    return reporting.flag_rates_by_product(_t(spark, location).users("product", "activated", "d7_retained", "d30_retained"))


def signups_over_time(spark: SparkSession, location: str) -> DataFrame:
    """Signups per product and signup day."""
    return reporting.signups_over_time(_t(spark, location).users("product", "signup_date"))


def retention_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """D7 retention share per segment."""
    return reporting.retention_by_segment(_t(spark, location).users("segment", "d7_retained"))


def users_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Users (distinct user ids) per country exactly as stored."""
    return reporting.users_by_country(_t(spark, location).accounts)


def active_sessions_by_product(spark: SparkSession, location: str) -> DataFrame:
    """Active sessions (once per session_id) per product."""
    return reporting.active_sessions_by_product(_t(spark, location).user_sessions)


def activation_by_variant(spark: SparkSession, location: str) -> DataFrame:
    """Mean activation flag per arm, to 3 decimals."""
    return reporting.activation_by_variant(_t(spark, location).users("ab_variant", "activated"))


def top_event_types(spark: SparkSession, location: str) -> DataFrame:
    """The ten most frequent event names (events once per event_id), ties by name."""
    return reporting.top_event_types(_t(spark, location).event_log)


def subscriptions_by_product(spark: SparkSession, location: str) -> DataFrame:
    """Subscriptions (newest versions) per product."""
    return reporting.subscriptions_by_product(_t(spark, location).subscriptions())


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Stored rows of each named table, repeats included."""
    t = _t(spark, location)
    return reporting.table_row_counts({"accounts": t.accounts, "user_sessions": t.user_sessions,
                                       "event_log": t.event_log, "plan_changes": t.plan_changes})


# Data checks and rollups
def data_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Rule violations per input table, counted over rows as stored."""
    t = _t(spark, location)
    return quality.data_quality_report(t.accounts, t.user_sessions, t.event_log, t.plan_changes)


def session_event_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Per active session: logged versus expected messages and start/end events."""
    t = _t(spark, location)
    return quality.session_event_reconciliation(t.user_sessions, t.event_log)


def late_arrival_report(spark: SparkSession, location: str) -> DataFrame:
    """Events per event date by arrival delay band, using each event's first arrival."""
    return quality.late_arrival_report(_t(spark, location).event_log)


def user_activity_rollup(spark: SparkSession, location: str) -> DataFrame:
    """One reusable row per user summarising sessions, events and subscriptions."""
    t = _t(spark, location)
    return rollups.user_activity_rollup(t.users("user_id"), t.user_sessions, t.event_log, t.subscriptions())


# Event derivation and export
def lifecycle_events(spark: SparkSession, location: str) -> DataFrame:
    """account_created, the two onboarding steps and the first message_sent per user."""
    t = _t(spark, location)
    return events.lifecycle_events(t.users(), t.onboarding_marks)


def session_events(spark: SparkSession, location: str) -> DataFrame:
    """Expand each distinct active session into started, message, feature and ended events."""
    t = _t(spark, location)
    return events.session_events(t.user_sessions, t.users("platform"))


def build_event_log(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Write the canonical event log (lifecycle events plus per-session events) at ``root`` and return it."""
    t = _t(spark, location)
    log = events.build_event_log(t.users(), t.onboarding_marks, t.user_sessions)
    return spark.read.parquet(write_snapshot(log, root or job_root(spark, "event_log", location)))


def flatten_events(spark: SparkSession, location: str) -> DataFrame:
    """One row per event (first arrival) with user dimensions and parsed properties."""
    t = _t(spark, location)
    return export.flatten_events(t.event_log, t.users("ab_variant", "segment", "country", "plan_type"))


def trim_events(spark: SparkSession, location: str, fraction: float = 0.15) -> DataFrame:
    """Events of a stable, hash-chosen ``fraction`` (default 15%) of whole users, all names kept."""
    return export.trim_events(_t(spark, location).event_log, fraction)


def event_payloads(spark: SparkSession, location: str, token: str | None = None) -> DataFrame:
    """Collector payloads of the flat export file; unreadable times become 2026-05-01 00:00 UTC."""
    return export.event_payloads(_t(spark, location).export_rows, FALLBACK_TIME, token)


def batch_payloads(spark: SparkSession, location: str) -> DataFrame:
    """The export payloads grouped into JSON-array upload batches of at most 2,000."""
    return export.batch_payloads(event_payloads(spark, location))


def deliver_batches(spark: SparkSession, location: str, sender=export.accept_all, pause: float = 0.2,
                    root: str | None = None) -> DataFrame:
    """Hand each upload batch to ``sender`` (a dry run by default), write the delivery ledger and return it.

    Sending happens once, in this call; reading the returned ledger sends nothing.
    """
    ledger = export.deliver_batches(batch_payloads(spark, location), sender, pause)
    return spark.read.parquet(write_snapshot(ledger, root or job_root(spark, "delivery_ledger", location)))


# Approximate counts
def approx_daily_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct active users per product and day."""
    return approx.approx_daily_active_users(_t(spark, location).user_sessions)


def approx_rolling_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct users over the trailing 28 calendar days, on a full date spine."""
    return approx.approx_rolling_active_users(_t(spark, location).user_sessions)


def approx_heavy_users(spark: SparkSession, location: str) -> DataFrame:
    """Users holding at least 1% of all event rows, with estimated row counts."""
    return approx.approx_heavy_users(_t(spark, location).event_log)


# Models
def power_user_model(spark: SparkSession, location: str) -> DataFrame:
    """Each user's probability of being a power user, from the first two weeks of activity."""
    t = _t(spark, location)
    return models.power_user_model(t.users(*models.USER_COLUMNS), t.user_sessions)


def d30_retention_model(spark: SparkSession, location: str) -> DataFrame:
    """Each user's probability of being retained at day 30, from the first two weeks of activity."""
    t = _t(spark, location)
    return models.d30_retention_model(t.users(*models.USER_COLUMNS), t.user_sessions)


def behavior_segment_clusters(spark: SparkSession, location: str) -> DataFrame:
    """K-means clusters of users by (log-scaled, standardised) activity, beside the stored segment."""
    t = _t(spark, location)
    return models.behavior_segment_clusters(t.users(*models.USER_COLUMNS), t.user_sessions)


# Further analyses
def onboarding_funnel_by_source(spark: SparkSession, location: str) -> DataFrame:
    """The five-step onboarding funnel per signup source instead of per product."""
    t = _t(spark, location)
    return funnels.onboarding_funnel(t.users("signup_source", "segment", "d7_retained", "d30_retained"), t.event_log, by="signup_source")


def stickiness(spark: SparkSession, location: str) -> DataFrame:
    """Daily active users over distinct users of the trailing 28 days, per product and date."""
    return retention.stickiness(_t(spark, location).user_sessions)


def feature_adoption_by_variant(spark: SparkSession, location: str) -> DataFrame:
    """Share of each arm's active users who used each feature at least once."""
    t = _t(spark, location)
    return features.feature_adoption_by_variant(t.users("ab_variant"), t.user_sessions)


def session_length_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Exact percentiles of active-session minutes and messages per product and segment."""
    t = _t(spark, location)
    return features.session_length_distribution(t.users("segment"), t.user_sessions)


def revenue_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Month-end recurring revenue per signup-month cohort and months since signup."""
    t = _t(spark, location)
    return revenue.revenue_cohorts(t.users("product", "signup_date"), t.subscriptions(), as_of=AS_OF)


def derive_user_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Each user's activation, day-7 and day-30 flags from logged activity instead of the stored flags."""
    t = _t(spark, location)
    return drivers.user_outcomes(t.users("signup_date"), t.user_sessions, t.event_log, as_of=AS_OF)


def habit_signals(spark: SparkSession, location: str) -> DataFrame:
    """Which first-week behaviour, and how much of it, separates users who stay from users who leave."""
    t = _t(spark, location)
    return drivers.habit_signals(t.users("product", "signup_date", "d30_retained"), t.user_sessions)


def churn_survival(spark: SparkSession, location: str) -> DataFrame:
    """The share of each product's segments still there by days since signup."""
    t = _t(spark, location)
    return drivers.churn_survival(t.users("product", "segment", "signup_date"), t.user_sessions, as_of=AS_OF)


def usage_around_upgrade(spark: SparkSession, location: str) -> DataFrame:
    """Weekly use before and after early and late upgraders leave the free plan."""
    t = _t(spark, location)
    return drivers.usage_around_upgrade(t.users("signup_date"), t.user_sessions, t.subscriptions(), as_of=AS_OF)


def mrr_movements(spark: SparkSession, location: str) -> DataFrame:
    """New, returning, growing, shrinking and lost recurring revenue per product and month."""
    return drivers.mrr_movements(_t(spark, location).subscriptions(), as_of=AS_OF)


def experiment_subgroup_effects(spark: SparkSession, location: str) -> DataFrame:
    """For whom the experiment worked: activation lift per subgroup with corrected p-values."""
    return drivers.experiment_subgroup_effects(_t(spark, location).users("ab_variant", "activated", *drivers.SUBGROUPS))
