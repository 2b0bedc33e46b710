"""DuckDB reference queries for the graph jobs whose results are deterministic."""

GRAPH = """
ledger AS (SELECT DISTINCT * EXCLUDE (memo) FROM card_transactions),
nodes AS MATERIALIZED (
    SELECT 'customer' AS node_type, customer_id AS node_id FROM ledger WHERE customer_id IS NOT NULL
    UNION SELECT 'merchant', merchant_id FROM ledger WHERE merchant_id IS NOT NULL),
customers AS (SELECT node_id AS customer_id FROM nodes WHERE node_type = 'customer'),
edges AS MATERIALIZED (
    SELECT *, ln(1 + txn_count) * ln(1 + total_amount) AS weight FROM (
        SELECT customer_id, merchant_id, count(amount) AS txn_count, coalesce(sum(amount), 0)::DOUBLE AS total_amount,
            avg(amount) AS avg_amount, min(txn_ts) AS first_txn, max(txn_ts) AS last_txn
        FROM ledger WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL GROUP BY ALL HAVING total_amount >= 0)),
arcs AS MATERIALIZED (
    SELECT 'customer' AS node_type, customer_id AS node_id, 'merchant' AS to_type, merchant_id AS to_id, weight
    FROM edges
    UNION ALL SELECT 'merchant', merchant_id, 'customer', customer_id, weight FROM edges)"""

GRAPH_EDGES = f"WITH {GRAPH} SELECT * FROM edges"

GRAPH_STRUCTURE_FEATURES = f"""
WITH {GRAPH}, degrees AS (SELECT to_type, to_id, count(*) AS theirs FROM arcs GROUP BY ALL)
SELECT node_type, node_id, count(weight) AS degree,
    coalesce(count(weight) / nullif((SELECT count(*) - 1 FROM nodes), 0), 1) AS degree_centrality,
    coalesce(sum(weight), 0) AS weighted_degree,
    coalesce(sum(weight * theirs) / nullif(sum(weight), 0), 0) AS avg_neighbor_degree,
    0::DOUBLE AS clustering_coefficient
FROM nodes LEFT JOIN arcs USING (node_type, node_id) LEFT JOIN degrees USING (to_type, to_id)
GROUP BY node_type, node_id"""


def _power_iteration_sql(directed_edges_sql: str) -> str:
    return f"""
WITH RECURSIVE {GRAPH},
shares AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY node_type, node_id) AS share FROM ({directed_edges_sql}) WHERE weight > 0),
ranks(step, node_type, node_id, score) AS (
    SELECT 0, node_type, node_id, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT step + 1, r.node_type, r.node_id,
        0.85 * coalesce(received, 0) + (1 - 0.85 * coalesce(sum(received) OVER (), 0)) / count(*) OVER ()
    FROM ranks r LEFT JOIN (
        SELECT to_type, to_id, sum(score * share) AS received
        FROM ranks JOIN shares USING (node_type, node_id) GROUP BY ALL
    ) ON to_type = r.node_type AND to_id = r.node_id
    WHERE step < 160)
SELECT node_type, node_id, score AS pagerank_score FROM ranks WHERE step = 160"""


PAGERANK = _power_iteration_sql("SELECT * FROM arcs")

PAGERANK_DIRECTED = _power_iteration_sql("""
    SELECT 'customer' AS node_type, customer_id AS node_id, 'merchant' AS to_type, merchant_id AS to_id,
        total_amount AS weight FROM edges""")

MERCHANT_RISK_EXPOSURE = f"""
WITH {GRAPH}, rated AS (SELECT *, coalesce(risk_score, 0) AS risk FROM edges LEFT JOIN merchants USING (merchant_id))
SELECT customer_id, coalesce(sum(risk), 0) AS merchant_risk_exposure,
    coalesce(avg((risk > 0.5)::INT), 0) AS high_risk_merchant_ratio, coalesce(max(risk), 0) AS max_merchant_risk,
    coalesce(sum(risk * weight) / nullif(sum(weight), 0), avg(risk), 0) AS weighted_avg_merchant_risk
FROM customers LEFT JOIN rated USING (customer_id) GROUP BY customer_id"""

PEER_RISK = f"""
WITH {GRAPH},
links AS (
    SELECT a.customer_id, coalesce(risk_score, 0) AS risk
    FROM edges a JOIN edges b ON a.merchant_id = b.merchant_id AND a.customer_id != b.customer_id
    LEFT JOIN customer_profiles p ON p.customer_id = b.customer_id)
SELECT customer_id, coalesce(avg(risk), 0) AS peer_risk_exposure,
    coalesce(avg((risk > 0.5)::INT), 0) AS high_risk_peer_ratio, count(*) FILTER (WHERE risk > 0.5) AS num_risky_peers
FROM customers LEFT JOIN links USING (customer_id) GROUP BY customer_id"""

_HOP = """(
    SELECT n.node_type, n.node_id, coalesce(sum(weight * risk) / nullif(sum(weight), 0), 0) AS risk
    FROM nodes n LEFT JOIN arcs USING (node_type, node_id) LEFT JOIN {} r ON r.node_type = to_type AND r.node_id = to_id
    GROUP BY ALL)"""

RISK_PROPAGATION = f"""
WITH {GRAPH},
own AS (
    SELECT node_type, node_id, coalesce(m.risk_score, p.risk_score, 0) AS risk FROM nodes
    LEFT JOIN merchants m ON node_type = 'merchant' AND node_id = merchant_id
    LEFT JOIN customer_profiles p ON node_type = 'customer' AND node_id = customer_id),
near AS {_HOP.format("own")}, far AS {_HOP.format("near")}
SELECT node_type, node_id, own.risk AS own_risk, near.risk AS hop_1_risk, far.risk AS hop_2_risk,
    near.risk + 0.5 * far.risk AS propagated_risk
FROM own JOIN near USING (node_type, node_id) JOIN far USING (node_type, node_id)"""

EGO_NETWORK = f"""
WITH {GRAPH},
egos AS (
    SELECT customer_id AS ego_id FROM customer_profiles SEMI JOIN edges USING (customer_id)
    WHERE risk_score IS NOT NULL ORDER BY risk_score DESC, customer_id LIMIT 3),
shops AS (SELECT ego_id, merchant_id FROM egos JOIN edges ON ego_id = customer_id),
people AS (SELECT DISTINCT ego_id, customer_id FROM shops JOIN edges USING (merchant_id))
SELECT ego_id, customer_id, merchant_id, IF(customer_id = ego_id, 0, 2) AS customer_hops, weight
FROM edges JOIN shops USING (merchant_id) JOIN people USING (ego_id, customer_id)"""

# Exact counts for comparison with the sketch-based estimates.
EXACT_PEER_COUNTS = f"""
WITH {GRAPH}
SELECT c.customer_id, count(DISTINCT a.merchant_id) AS num_merchants, count(DISTINCT b.customer_id) AS peer_count
FROM customers c LEFT JOIN edges a USING (customer_id)
LEFT JOIN edges b ON a.merchant_id = b.merchant_id AND a.customer_id != b.customer_id GROUP BY ALL"""
