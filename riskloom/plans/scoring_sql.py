"""DuckDB reference queries for the scoring jobs. Shapley values are computed exactly by enumerating all coalitions."""

from riskloom.plans.monitoring_sql import GATE_PASSED, RISK_LEVEL, metrics
from riskloom.plans.store_sql import STORE, unpivot_sql

_GOES_LEFT = "coalesce(value < threshold, missing_left)"

TREE_NODES = """
forests AS (SELECT model_version, unnest(['a', 'b']) AS forest, unnest([trees_a, trees_b]) AS trees FROM saved_models),
numbered_trees AS (SELECT * EXCLUDE (trees), unnest(range(len(trees))) AS tree, unnest(trees) AS nodes FROM forests),
tree_nodes AS MATERIALIZED (
    SELECT * EXCLUDE (node), node.* FROM (
        SELECT * EXCLUDE (nodes), unnest(range(len(nodes)))::INT AS place, unnest(nodes) AS node
        FROM numbered_trees))"""


def scores(
    source: str, key: str, version_filter: str = "model_version = 'latest'"
) -> str:
    """Build recursive CTEs ending in ``scores(id, model_version, risk_score)``, with the source's ``key`` as ``id``."""
    return f"""{TREE_NODES},
inputs AS MATERIALIZED {unpivot_sql(source, keep=f"{key} AS id")},
walk(id, model_version, forest, tree, place) AS (
    SELECT unnest((SELECT list(DISTINCT id) FROM inputs)), model_version, forest, tree, place
    FROM tree_nodes WHERE place = 0 AND {version_filter}
    UNION ALL
    SELECT w.id, model_version, forest, tree, IF({_GOES_LEFT}, left_node, right_node)
    FROM walk w JOIN tree_nodes USING (model_version, forest, tree, place)
    JOIN inputs i ON i.id = w.id AND feature_name = feature),
margins AS (
    SELECT id, model_version, sum(leaf_value) FILTER (WHERE forest = 'a') AS a,
        sum(leaf_value) FILTER (WHERE forest = 'b') AS b
    FROM walk JOIN tree_nodes USING (model_version, forest, tree, place) WHERE feature IS NULL GROUP BY ALL),
scores AS (
    SELECT id, model_version,
        1 / (1 + exp(-meta_intercept - meta_weight_a / (1 + exp(-a)) - meta_weight_b / (1 + exp(-b)))) AS risk_score
    FROM margins JOIN saved_models USING (model_version))"""


# A leaf depends only on the features on its decision path, so only subsets of those features are enumerated.
_CONTRIBUTIONS = f"""
explained AS (SELECT * FROM tree_nodes WHERE model_version = 'latest' AND forest = 'a'),
turns AS (
    SELECT c.tree, c.place, p.place AS parent, p.feature, p.threshold, p.missing_left,
        p.left_node = c.place AS is_left, c.cover / p.cover AS share
    FROM explained c JOIN explained p ON c.tree = p.tree AND c.place IN (p.left_node, p.right_node)),
climb(tree, leaf, leaf_value, place) AS (
    SELECT tree, place, leaf_value, place FROM explained WHERE feature IS NULL
    UNION ALL SELECT tree, leaf, leaf_value, parent FROM climb JOIN turns USING (tree, place)),
players AS (
    SELECT id, tree, leaf, leaf_value, feature, product(share) AS if_absent,
        bool_and({_GOES_LEFT} = is_left)::INT AS if_present
    FROM climb JOIN turns USING (tree, place) JOIN inputs ON feature_name = feature GROUP BY ALL),
coalitions AS (
    SELECT *, unnest(range(1 << n)) AS members FROM (
        SELECT id, leaf_value, count(*)::INT AS n, list(struct_pack(feature, if_absent, if_present)) AS team
        FROM players GROUP BY id, tree, leaf, leaf_value)),
payoffs AS (
    SELECT id, n, members, bit_count(members) AS size, unnest(range(n)) AS seat,
        unnest([p.feature FOR p IN team]) AS feature_name,
        leaf_value * list_product([IF((members >> k) & 1 = 1, team[k + 1].if_present, team[k + 1].if_absent)
            FOR k IN range(n)])
            AS worth
    FROM coalitions),
shapley AS (
    SELECT id, feature_name, sum(worth / gamma(n + 1) * CASE WHEN (members >> seat) & 1 = 1
        THEN gamma(size) * gamma(n - size + 1) ELSE -gamma(size + 1) * gamma(n - size) END) AS effect
    FROM payoffs GROUP BY ALL),
effects AS (
    SELECT id, feature_name, value, coalesce(effect, 0) AS effect FROM inputs LEFT JOIN shapley USING (id, feature_name)
    WHERE feature_name IN (SELECT unnest(feature_names) FROM saved_models WHERE model_version = 'latest'))"""

_PORTFOLIO = f"{STORE}, {scores('latest', 'customer_id')}"

BATCH_SCORING = f"""
WITH RECURSIVE {_PORTFOLIO}
SELECT DISTINCT request_id, customer_id, feature_timestamp, risk_score, {RISK_LEVEL} AS risk_level,
    1 - 2 * abs(0.5 - risk_score) AS confidence, model_version
FROM (SELECT request_id, unnest(customer_ids) AS customer_id FROM scoring_requests WHERE endpoint = '/predict/batch')
JOIN latest USING (customer_id) JOIN scores ON id = customer_id"""

EXPLAINED_SCORING = f"""
WITH RECURSIVE {_PORTFOLIO}, {_CONTRIBUTIONS},
reasons AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(abs(effect), 12) DESC, feature_name) AS standing
    FROM effects QUALIFY standing <= 5)
SELECT request_id, coalesce(standing, 0)::INT AS reason_rank, customer_id,
    CASE WHEN customer_id IS NULL THEN 'invalid' WHEN risk_score IS NULL THEN 'not_found' ELSE 'ok' END AS status,
    risk_score, {RISK_LEVEL} AS risk_level, feature_name, value AS feature_value, abs(effect) AS contribution,
    CASE WHEN round(effect, 12) > 0 THEN 'increases_risk' WHEN effect IS NOT NULL THEN 'decreases_risk' END AS direction
FROM (SELECT DISTINCT * FROM scoring_requests WHERE endpoint = '/predict')
LEFT JOIN scores s ON s.id = customer_id
LEFT JOIN reasons r ON r.id = IF(include_explanation IS FALSE, NULL, customer_id)"""

_TOP_FEATURES = ", ".join(
    f"top[{n}].feature_name AS top_feature_{n}, abs(top[{n}].effect) AS top_feature_{n}_contribution"
    for n in range(1, 6)
)

PORTFOLIO_WITHOUT_IDS = f"""
WITH RECURSIVE {_PORTFOLIO}, {_CONTRIBUTIONS},
ranked AS (
    SELECT id, list(struct_pack(feature_name, effect) ORDER BY round(abs(effect), 12) DESC, feature_name) AS top
    FROM effects GROUP BY id)
SELECT customer_id, risk_score, {RISK_LEVEL} AS risk_level, risk_score >= 0.5 AS predicted_default, model_version,
    feature_version, {_TOP_FEATURES}
FROM scores JOIN ranked USING (id) JOIN latest ON id = customer_id"""

CONTRIBUTION_SUMMARY = f"""
WITH RECURSIVE {_PORTFOLIO}, {_CONTRIBUTIONS}
SELECT feature_name, count(*) AS customer_count, avg(abs(effect)) AS mean_abs_contribution,
    avg(effect) AS mean_contribution, min(effect) AS min_contribution, max(effect) AS max_contribution
FROM effects GROUP BY ALL"""

MODEL_SELECTION = f"""
WITH RECURSIVE {STORE},
february AS (
    SELECT *, event_date || customer_id AS label_id FROM labelled WHERE event_date BETWEEN '2024-02-01'
        AND '2024-02-29'),
{scores("february", "label_id", "true")},
rounded AS (SELECT model_version, round(risk_score, 9) AS risk_score, is_default
    FROM scores JOIN february ON id = label_id),
{metrics("rounded", "model_version")}
SELECT model_version, len(feature_names)::INT AS feature_count, (SELECT count(*) FROM february) AS sample_count,
    auc_roc, ks_statistic, gini_coefficient, {GATE_PASSED},
    auc_roc IS NOT NULL
        AND row_number() OVER (ORDER BY round(auc_roc, 13) DESC NULLS LAST, model_version) = 1 AS selected
FROM saved_models LEFT JOIN metrics USING (model_version)"""
