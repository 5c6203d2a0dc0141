"""Graph analysis queries over the transfer network."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.graph import communities, components, cycles, propagation, tracing
from riskmill.queries import inputs
from riskmill.queries.inputs import TOTAL_AMOUNT_EXPR, WITH_LAYERS


def _build_links_cte(condition: str) -> str:
    return f"""links AS MATERIALIZED (
    SELECT origin_account AS src, dest_account AS dst, amount, step_hour, is_fraud FROM scored
    WHERE transaction_type = 'TRANSFER' AND origin_account <> dest_account AND {condition})"""


def suspicious_account_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the suspicious transfer graph, so related alerts are investigated as one case."""
    return components.suspicious_networks(inputs.scored(spark, data_dir))


SUSPICIOUS_ACCOUNT_NETWORKS_SQL = f"""{WITH_LAYERS}, {_build_links_cte("is_suspicious")},
ties AS MATERIALIZED (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
reach(account, start) AS (
    SELECT src, src FROM ties GROUP BY src HAVING src < min(dst)
    UNION SELECT dst, start FROM reach JOIN ties ON src = account AND start < dst),
members AS (SELECT account, min(start) AS network FROM reach GROUP BY account),
totals AS (SELECT network, count(*) AS network_transfers, count(*) FILTER (is_fraud = 1) AS network_frauds
           FROM links JOIN members ON src = account GROUP BY network)
SELECT account, network, count(*) OVER (PARTITION BY network) AS network_size, network_transfers, network_frauds
FROM members JOIN totals USING (network)"""


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by cycles of large transfers (strongly connected components)."""
    return cycles.find_circular_flow_groups(inputs.staged(spark, data_dir))


CIRCULAR_FLOW_GROUPS_SQL = f"""{WITH_LAYERS}, {_build_links_cte("amount >= 200000")},
relays AS MATERIALIZED (SELECT DISTINCT src, dst FROM links
                        WHERE src IN (SELECT dst FROM links) AND dst IN (SELECT src FROM links)),
reach(start, account) AS (
    SELECT src, dst FROM relays UNION SELECT start, dst FROM reach JOIN relays ON src = account),
members AS (SELECT account, min(start) AS flow_group
            FROM (SELECT start, account FROM reach INTERSECT SELECT account, start FROM reach) GROUP BY account),
totals AS (SELECT s.flow_group, count(*) AS inner_transfers, {TOTAL_AMOUNT_EXPR} AS inner_amount
           FROM links JOIN members s ON src = s.account JOIN members d ON dst = d.account
           WHERE s.flow_group = d.flow_group GROUP BY ALL)
SELECT account, flow_group, count(*) OVER (PARTITION BY flow_group) AS group_size, inner_transfers, inner_amount
FROM members JOIN totals USING (flow_group)"""


def trace_fraud_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace stolen funds forward in time, returning each reachable account and its earliest arrival hour."""
    return tracing.trace_fraud_funds(inputs.staged(spark, data_dir))


TRACE_FRAUD_FUNDS_SQL = f"""{WITH_LAYERS}, {_build_links_cte("amount > 0 AND step_hour IS NOT NULL")},
arrivals(holder, since) AS (
    SELECT dst, step_hour FROM links WHERE is_fraud = 1
    UNION SELECT dst, step_hour FROM arrivals JOIN links ON src = holder AND since <= step_hour)
SELECT dst AS account, min(step_hour) AS first_step, count(*) AS tainted_transfers, {TOTAL_AMOUNT_EXPR} AS tainted_amount,
       count(*) FILTER (is_fraud = 1) > 0 AS direct
FROM links WHERE is_fraud = 1 OR EXISTS (FROM arrivals WHERE holder = src AND since <= step_hour) GROUP BY dst"""


def account_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score account risk with personalized PageRank over transfers, seeded from the receivers of known fraud."""
    return propagation.propagate_risk(inputs.staged(spark, data_dir))


_RISK_ITERATION_CTES = ",".join(
    f"""
risk_{iteration + 1} AS MATERIALIZED (
    SELECT account, is_source, sends, start,
           coalesce(received, 0) + start * (SELECT sum(risk * if(sends, 0.15, 1)) FROM risk_{iteration}) AS risk
    FROM risk_0 LEFT JOIN (SELECT dst, 0.85 * sum(risk * share) AS received
                           FROM shares JOIN risk_{iteration} ON account = src GROUP BY dst) ON account = dst)"""
    for iteration in range(10)
)

ACCOUNT_RISK_PROPAGATION_SQL = f"""{WITH_LAYERS}, {_build_links_cte("amount > 0")},
shares AS MATERIALIZED (SELECT src, dst, amount / sum(amount) OVER (PARTITION BY src) AS share FROM links),
accounts AS (
    SELECT account, account IN (SELECT dst FROM links WHERE is_fraud = 1) AS is_source,
           account IN (SELECT src FROM links) AS sends
    FROM (SELECT DISTINCT unnest([src, dst]) AS account FROM links)),
risk_0 AS MATERIALIZED (
    SELECT *, if(is_source, 1 / count(*) OVER (PARTITION BY is_source), 0) AS start, start AS risk FROM accounts),
{_RISK_ITERATION_CTES}
SELECT account, is_source, risk FROM risk_10"""


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the transfer network and rank them by their share of suspicious transfers."""
    return communities.detect_account_communities(inputs.scored(spark, data_dir))
