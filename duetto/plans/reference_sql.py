"""Reference SQL for the jobs, in DuckDB's dialect, over the input tables as views.

Each constant states independently, in flat SQL, what one job returns; the tests
run it on the same tables and compare results with the Spark job. Shared common
table expressions are written once and prefixed to the queries that use them.
"""

from __future__ import annotations

# The current successful search per seed, its first hit, and the roster entities.
ENTITIES_CTE = """
cur_search AS (
  SELECT * FROM search_responses WHERE status = 200 AND artists IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY graph_id, seed_pos ORDER BY fetched_at DESC, request_id DESC) = 1
),
first_hit AS (
  SELECT graph_id, seed_pos, artists[1] AS h FROM cur_search WHERE len(artists) > 0
),
kept AS (
  SELECT graph_id, seed_pos, h FROM first_hit WHERE h.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY graph_id, h.id ORDER BY seed_pos) = 1
),
ents AS (
  SELECT graph_id,
         CAST(row_number() OVER (PARTITION BY graph_id ORDER BY seed_pos) - 1 AS INTEGER) AS idx,
         seed_pos, h.id AS id, h.name AS name, h.area.name AS country,
         CASE WHEN h.type = 'Person' THEN h.gender ELSE 'NA' END AS gender,
         CASE WHEN h.type = 'Person' THEN 'author' ELSE h.type END AS type,
         h['begin-area'].name AS city
  FROM kept
)
"""

# Current catalogue per roster and owner, flattened to track credits of the first page.
CREDITS_CTE = """
cur_cat AS (
  SELECT * FROM catalog_pages
  QUALIFY row_number() OVER (PARTITION BY graph_id, owner_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
rel AS (
  SELECT graph_id, owner_id, unnest(releases) AS r,
         CAST(generate_subscripts(releases, 1) - 1 AS INTEGER) AS release_pos
  FROM cur_cat
),
med AS (
  SELECT graph_id, owner_id, release_pos, r.title AS title, unnest(r.media) AS m,
         CAST(generate_subscripts(r.media, 1) - 1 AS INTEGER) AS medium_pos
  FROM rel WHERE release_pos < 100
),
trk AS (
  SELECT graph_id, owner_id, release_pos, medium_pos, title, unnest(m.tracks) AS t,
         CAST(generate_subscripts(m.tracks, 1) - 1 AS INTEGER) AS track_pos
  FROM med
),
cr AS (
  SELECT graph_id, owner_id, release_pos, medium_pos, track_pos, title,
         coalesce(cardinality(t.recording) > 0, false) AS has_recording,
         unnest(t['artist-credit']) AS c,
         CAST(generate_subscripts(t['artist-credit'], 1) - 1 AS INTEGER) AS credit_pos
  FROM trk
),
credits AS (
  SELECT graph_id, owner_id, release_pos, medium_pos, track_pos, credit_pos, title, has_recording,
         c.artist.id AS credited_id
  FROM cr
)
"""

DIRECTED_CTE = """
directed AS (
  SELECT c.graph_id, c.owner_id AS src, c.credited_id AS dst,
         CAST(count(DISTINCT c.title) + max(CASE WHEN c.title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_titles
  FROM credits c
  JOIN ents o ON o.graph_id = c.graph_id AND o.id = c.owner_id
  JOIN ents d ON d.graph_id = c.graph_id AND d.id = c.credited_id
  WHERE c.has_recording AND c.credited_id IS NOT NULL AND c.credited_id <> c.owner_id
  GROUP BY ALL
),
edges AS (
  SELECT graph_id, least(src, dst) AS a, greatest(src, dst) AS b, CAST(sum(n_titles) AS BIGINT) AS weight
  FROM directed GROUP BY ALL
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


ROSTER_ENTITIES_SQL = _with(ENTITIES_CTE) + "SELECT * FROM ents"

FLATTEN_CREDITS_SQL = _with(CREDITS_CTE) + "SELECT * FROM credits"

COUNT_COLLABORATIONS_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE) + "SELECT * FROM directed"

COLLABORATION_EDGES_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE) + "SELECT * FROM edges WHERE weight > 0"

# Current catalogue per owner over all rosters, flattened the same way.
GLOBAL_CREDITS_CTE = """
cur_owner AS (
  SELECT * FROM catalog_pages
  QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
g_rel AS (
  SELECT owner_id, unnest(releases) AS r, generate_subscripts(releases, 1) - 1 AS release_pos FROM cur_owner
),
g_med AS (SELECT owner_id, r.title AS title, unnest(r.media) AS m FROM g_rel WHERE release_pos < 100),
g_trk AS (SELECT owner_id, title, unnest(m.tracks) AS t FROM g_med),
g_cr AS (
  SELECT owner_id, title, coalesce(cardinality(t.recording) > 0, false) AS has_recording,
         unnest(t['artist-credit']) AS c
  FROM g_trk
),
g_credits AS (SELECT owner_id, title, has_recording, c.artist.id AS credited_id FROM g_cr),
g_directed AS (
  SELECT owner_id AS src, credited_id AS dst,
         count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS n_titles
  FROM g_credits
  WHERE has_recording AND credited_id IS NOT NULL AND credited_id <> owner_id
  GROUP BY ALL
),
g_edges AS (
  SELECT least(src, dst) AS a, greatest(src, dst) AS b, CAST(sum(n_titles) AS BIGINT) AS weight
  FROM g_directed GROUP BY ALL
)
"""

RELEASES_CTE = """
cur_cat AS (
  SELECT * FROM catalog_pages
  QUALIFY row_number() OVER (PARTITION BY graph_id, owner_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
releases AS (
  SELECT graph_id, owner_id, CAST(generate_subscripts(releases, 1) - 1 AS INTEGER) AS release_pos,
         unnest(releases) AS r, release_count
  FROM cur_cat
),
listed AS (
  SELECT graph_id, owner_id, release_pos, r.id AS release_id, r.title AS title,
         CAST(coalesce(len(r.media), 0) AS INTEGER) AS n_media
  FROM releases
)
"""

READ_RELEASES_SQL = _with(RELEASES_CTE) + "SELECT * FROM listed"

CAP_RELEASES_SQL = (
    _with(RELEASES_CTE) + "SELECT graph_id, owner_id, release_pos, release_id, title FROM listed WHERE release_pos < 100"
)

COUNT_RELEASES_SQL = _with(RELEASES_CTE) + """
SELECT c.graph_id, c.owner_id,
       CAST(count(l.release_pos) AS BIGINT) AS number_releases,
       CAST(count(DISTINCT l.title) + max(CASE WHEN l.release_pos IS NOT NULL AND l.title IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS distinct_titles
FROM cur_cat c LEFT JOIN listed l
  ON l.graph_id = c.graph_id AND l.owner_id = c.owner_id AND l.release_pos < 100
GROUP BY ALL
"""

CAPPED_CATALOGUES_SQL = _with(RELEASES_CTE) + """
SELECT graph_id, owner_id, CAST(len(releases) AS INTEGER) AS listed, release_count AS reported,
       CAST(release_count - len(releases) AS INTEGER) AS missing
FROM cur_cat WHERE release_count > len(releases)
"""

BEST_MATCH_SQL = _with(ENTITIES_CTE) + """
SELECT graph_id, seed_pos, h.id AS id, h.name AS name, h.score AS score, h.type AS type, h.gender AS gender,
       h.area.name AS area_name, h['begin-area'].name AS begin_area_name
FROM first_hit
"""

INDEX_ROSTER_SQL = _with(ENTITIES_CTE) + "SELECT graph_id, id, seed_pos, idx FROM ents"

UNRESOLVED_SEEDS_SQL = _with(ENTITIES_CTE) + """
, seeds AS (SELECT graph_id, seed_pos, min(seed_name) AS seed_name FROM roster_seeds GROUP BY ALL),
attempts AS (
  SELECT graph_id, seed_pos, max(CASE WHEN status = 200 AND artists IS NOT NULL THEN 1 ELSE 0 END) AS any_usable
  FROM search_responses GROUP BY ALL
)
SELECT s.graph_id, s.seed_pos, s.seed_name,
       CASE WHEN a.any_usable IS NULL THEN 'never_searched'
            WHEN c.graph_id IS NULL THEN 'failed'
            ELSE 'no_hits' END AS reason
FROM seeds s
LEFT JOIN attempts a USING (graph_id, seed_pos)
LEFT JOIN cur_search c USING (graph_id, seed_pos)
WHERE a.any_usable IS NULL OR c.graph_id IS NULL OR len(c.artists) = 0
"""

DUPLICATE_RESOLUTIONS_SQL = _with(ENTITIES_CTE) + """
SELECT graph_id, h.id AS id, CAST(count(DISTINCT seed_pos) AS INTEGER) AS n_seeds, min(seed_pos) AS kept_pos,
       list_sort(list(DISTINCT seed_pos)) AS seed_positions
FROM first_hit WHERE h.id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT seed_pos) >= 2
"""

ASYMMETRIC_PAIRS_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE) + """
SELECT graph_id, least(src, dst) AS a, greatest(src, dst) AS b,
       CAST(sum(CASE WHEN src < dst THEN n_titles ELSE 0 END) AS BIGINT) AS ab,
       CAST(sum(CASE WHEN src > dst THEN n_titles ELSE 0 END) AS BIGINT) AS ba
FROM directed GROUP BY ALL
HAVING sum(CASE WHEN src < dst THEN n_titles ELSE 0 END) <> sum(CASE WHEN src > dst THEN n_titles ELSE 0 END)
"""

DEGREE_CTE = """
ends AS (SELECT graph_id, a AS id, weight FROM edges UNION ALL SELECT graph_id, b AS id, weight FROM edges),
degrees AS (
  SELECT e.graph_id, e.idx, e.id, e.name, CAST(count(x.id) AS BIGINT) AS degree,
         CAST(coalesce(sum(x.weight), 0) AS BIGINT) AS strength
  FROM ents e LEFT JOIN ends x ON x.graph_id = e.graph_id AND x.id = e.id
  GROUP BY ALL
)
"""

GRAPH_SUMMARY_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE) + """
, fetched AS (SELECT DISTINCT graph_id, owner_id AS id FROM catalog_pages),
nodes AS (
  SELECT e.graph_id, count(*) AS n, count(f.id) AS n_fetched
  FROM ents e LEFT JOIN fetched f USING (graph_id, id) GROUP BY ALL
),
links AS (SELECT graph_id, count(*) AS n_edges, sum(weight) AS total, max(weight) AS mx FROM edges GROUP BY ALL)
SELECT n.graph_id, CAST(n.n AS BIGINT) AS n_entities, CAST(n.n_fetched AS BIGINT) AS n_fetched,
       CAST(coalesce(l.n_edges, 0) AS BIGINT) AS n_edges, CAST(coalesce(l.total, 0) AS BIGINT) AS total_weight,
       CAST(l.mx AS BIGINT) AS max_weight,
       CASE WHEN n.n >= 2 THEN coalesce(l.n_edges, 0) / (n.n * (n.n - 1) / 2.0) END AS density
FROM nodes n LEFT JOIN links l USING (graph_id)
"""

GLOBAL_COLLABORATION_EDGES_SQL = _with(GLOBAL_CREDITS_CTE) + "SELECT * FROM g_edges WHERE weight > 0"

TOP_COLLABORATORS_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE) + """
, nb AS (
  SELECT graph_id, a AS id, b AS other, weight FROM edges UNION ALL SELECT graph_id, b, a, weight FROM edges
)
SELECT nb.graph_id, nb.id,
       CAST(row_number() OVER (PARTITION BY nb.graph_id, nb.id ORDER BY nb.weight DESC, e.idx) AS INTEGER) AS rank,
       nb.other AS neighbour_id, e.idx AS neighbour_idx, nb.weight
FROM nb JOIN ents e ON e.graph_id = nb.graph_id AND e.id = nb.other
QUALIFY rank <= 5
"""

STRONGEST_PAIRS_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY weight DESC, graph_id, a, b) AS INTEGER) AS rank, graph_id, a, b, weight
FROM edges QUALIFY rank <= 100
"""

ISOLATED_ENTITIES_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE, DEGREE_CTE) + """
SELECT d.graph_id, d.idx, d.id,
       EXISTS (SELECT 1 FROM catalog_pages p WHERE p.graph_id = d.graph_id AND p.owner_id = d.id) AS fetched
FROM degrees d WHERE d.degree = 0
"""

ENTITY_ROSTER_MEMBERSHIPS_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE, DEGREE_CTE) + """
SELECT id, arg_min(name, graph_id) AS name, CAST(count(DISTINCT graph_id) AS BIGINT) AS n_graphs,
       CAST(sum(strength) AS BIGINT) AS total_weight
FROM degrees GROUP BY id
"""

DEGREE_DISTRIBUTION_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE, DEGREE_CTE) + """
SELECT graph_id, degree, CAST(count(*) AS BIGINT) AS n_entities FROM degrees GROUP BY ALL
"""

VALID_MATRICES_CTE = """
uniq AS (SELECT DISTINCT matrix_id, i, vector FROM weight_matrices),
checked AS (
  SELECT matrix_id, count(*) AS n
  FROM uniq GROUP BY matrix_id
  HAVING count(DISTINCT i) = count(*) AND min(i) = 0 AND max(i) = count(*) - 1
     AND min(len(vector)) = count(*) AND max(len(vector)) = count(*)
     AND bool_and(list_count(vector) = len(vector)) AND bool_and(coalesce(list_min(vector), 0) >= 0)
),
vrows AS (SELECT u.matrix_id, u.i, u.vector, j.n FROM uniq u JOIN checked j USING (matrix_id)),
cells AS (
  SELECT matrix_id, i, n, CAST(generate_subscripts(vector, 1) - 1 AS INTEGER) AS j, unnest(vector) AS value
  FROM vrows
)
"""

MATRIX_TO_CELLS_SQL = _with(VALID_MATRICES_CTE) + "SELECT matrix_id, i, j, value FROM cells WHERE value <> 0"

NODE_STRENGTH_SQL = _with(VALID_MATRICES_CTE) + """
SELECT matrix_id, i, CAST(list_sum(vector) AS BIGINT) AS value FROM vrows
"""

GRAPH_SCALE_SQL = _with(VALID_MATRICES_CTE) + """
SELECT matrix_id, CAST(n AS INTEGER) AS n, CAST(sum(list_sum(vector)) AS BIGINT) AS total,
       least(0.15, pi() / n) AS padding,
       CASE WHEN sum(list_sum(vector)) > 0 THEN (2 * pi() - least(0.15, pi() / n) * n) / sum(list_sum(vector)) END AS k
FROM vrows GROUP BY matrix_id, n
"""

NEIGHBOR_ORDER_SQL = _with(VALID_MATRICES_CTE) + """
SELECT matrix_id, i, j, CAST(((i - 1 - j) % n + n) % n AS INTEGER) AS pos, value FROM cells
"""

GROUP_INTERVALS_SQL = _with(VALID_MATRICES_CTE) + """
, s AS (
  SELECT matrix_id, i, n, CAST(list_sum(vector) AS BIGINT) AS value,
         coalesce(sum(list_sum(vector)) OVER (PARTITION BY matrix_id ORDER BY i
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         sum(list_sum(vector)) OVER (PARTITION BY matrix_id) AS total
  FROM vrows
),
k AS (SELECT *, least(0.15, pi() / n) AS p,
             CASE WHEN total > 0 THEN (2 * pi() - least(0.15, pi() / n) * n) / total END AS k FROM s)
SELECT matrix_id, i, value, k * before + p * i AS start_angle, k * before + p * i + k * value AS end_angle FROM k
"""

PAIR_RECIPROCALS_SQL = _with(VALID_MATRICES_CTE) + """
SELECT x.matrix_id, x.i, x.j, x.value AS v_ij, y.value AS v_ji
FROM cells x JOIN cells y ON y.matrix_id = x.matrix_id AND y.i = x.j AND y.j = x.i
WHERE x.i <= x.j
"""

HOVER_POPULARITY_SQL = """
SELECT graph_id, kind, source_idx, target_idx,
       CAST(count(DISTINCT event_id) AS BIGINT) AS n_events, CAST(count(DISTINCT viewer_id) AS BIGINT) AS n_viewers,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM hover_events GROUP BY ALL
"""

APPROX_DAILY_VIEWERS_EXACT_SQL = """
SELECT graph_id, CAST(occurred_at AS DATE) AS day, CAST(count(DISTINCT viewer_id) AS BIGINT) AS approx_viewers
FROM hover_events GROUP BY ALL
"""

READ_SEARCH_RESULTS_SQL = _with(ENTITIES_CTE) + "SELECT graph_id, seed_pos, request_id, artists FROM cur_search"

PROJECT_ENTITY_SQL = _with(ENTITIES_CTE) + """
SELECT graph_id, seed_pos, h.id AS id, h.name AS name, h.area.name AS country, h['begin-area'].name AS city,
       h.type AS type, h.gender AS gender
FROM first_hit
"""

NORMALIZE_KIND_SQL = _with(ENTITIES_CTE) + """
SELECT graph_id, seed_pos, h.id AS id,
       CASE WHEN h.type = 'Person' THEN 'author' ELSE h.type END AS type,
       CASE WHEN h.type = 'Person' THEN h.gender ELSE 'NA' END AS gender
FROM first_hit
"""

RECODE_LABELS_SQL = _with(ENTITIES_CTE) + """
, lab AS (
  SELECT field, value, min(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) AS label FROM label_maps GROUP BY ALL
)
SELECT e.graph_id, e.idx, coalesce(g.label, e.gender) AS gender_label, coalesce(t.label, e.type) AS type_label,
       coalesce(c.label, e.country) AS country_label
FROM ents e
LEFT JOIN lab g ON g.field = 'gender' AND g.value = e.gender
LEFT JOIN lab t ON t.field = 'type' AND t.value = e.type
LEFT JOIN lab c ON c.field = 'country' AND c.value = e.country
"""

ATTACH_CATALOG_SQL = _with(ENTITIES_CTE, RELEASES_CTE) + """
SELECT l.graph_id, e.idx, l.owner_id, l.release_pos, l.title
FROM listed l JOIN ents e ON e.graph_id = l.graph_id AND e.id = l.owner_id
WHERE l.release_pos < 100
"""

COLLECT_TITLES_SQL = _with(RELEASES_CTE) + """
SELECT graph_id, owner_id, list_transform(releases[1:100], lambda r: r.title) AS record_list FROM cur_cat
"""

REQUIRE_RECORDING_SQL = _with(CREDITS_CTE) + "SELECT * FROM credits WHERE has_recording"

DROP_SELF_PAIRS_SQL = _with(CREDITS_CTE) + """
SELECT * FROM credits WHERE has_recording AND credited_id IS NOT NULL AND credited_id <> owner_id
"""

RESTRICT_TO_ROSTER_SQL = _with(ENTITIES_CTE, CREDITS_CTE) + """
SELECT * FROM credits c
WHERE has_recording AND credited_id IS NOT NULL AND credited_id <> owner_id
  AND EXISTS (SELECT 1 FROM ents o WHERE o.graph_id = c.graph_id AND o.id = c.owner_id)
  AND EXISTS (SELECT 1 FROM ents d WHERE d.graph_id = c.graph_id AND d.id = c.credited_id)
"""

DENSIFY_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE) + """
SELECT e.graph_id, e.idx AS i, o.idx AS j, CAST(coalesce(d.n_titles, 0) AS BIGINT) AS value
FROM ents e JOIN ents o ON o.graph_id = e.graph_id
LEFT JOIN directed d ON d.graph_id = e.graph_id AND d.src = e.id AND d.dst = o.id
"""

NEIGHBOURS_CTE = """
nb AS (SELECT graph_id, a AS id, b AS other, weight FROM edges UNION ALL SELECT graph_id, b, a, weight FROM edges)
"""

ADJACENCY_VECTORS_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE, NEIGHBOURS_CTE) + """
SELECT e.graph_id, e.idx, e.id, list(CAST(coalesce(w.weight, 0) AS BIGINT) ORDER BY o.idx) AS colaborations
FROM ents e JOIN ents o ON o.graph_id = e.graph_id
LEFT JOIN nb w ON w.graph_id = e.graph_id AND w.id = e.id AND w.other = o.id
GROUP BY e.graph_id, e.idx, e.id
"""

PAIR_KEY_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE) + """
SELECT x.graph_id, x.a, x.b, x.a || '+' || x.b AS id_key,
       CAST(ea.idx AS VARCHAR) || '-' || CAST(eb.idx AS VARCHAR) AS idx_key
FROM edges x
JOIN ents ea ON ea.graph_id = x.graph_id AND ea.id = x.a
JOIN ents eb ON eb.graph_id = x.graph_id AND eb.id = x.b
"""

TRIANGLE_COUNTS_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE, DEGREE_CTE, NEIGHBOURS_CTE) + """
, tri AS (
  SELECT x.graph_id, x.id, count(*) AS t
  FROM nb x
  JOIN nb y ON y.graph_id = x.graph_id AND y.id = x.id AND x.other < y.other
  JOIN nb z ON z.graph_id = x.graph_id AND z.id = x.other AND z.other = y.other
  GROUP BY ALL
)
SELECT d.graph_id, d.idx, CAST(coalesce(tri.t, 0) AS BIGINT) AS triangles,
       CASE WHEN d.degree >= 2 THEN coalesce(tri.t, 0) / (d.degree * (d.degree - 1) / 2.0) END AS clustering
FROM degrees d LEFT JOIN tri ON tri.graph_id = d.graph_id AND tri.id = d.id
"""

CHORD_PAIRS_CTE = """
pairs AS (
  SELECT x.matrix_id, x.i, x.j, x.value AS v_ij, y.value AS v_ji
  FROM cells x JOIN cells y ON y.matrix_id = x.matrix_id AND y.i = x.j AND y.j = x.i
  WHERE x.i <= x.j
),
nonempty AS (SELECT * FROM pairs WHERE v_ij <> 0 OR v_ji <> 0),
oriented AS (
  SELECT matrix_id, i AS lo, j AS hi,
         CASE WHEN v_ij < v_ji THEN j ELSE i END AS source_idx,
         CASE WHEN v_ij < v_ji THEN i ELSE j END AS target_idx,
         CASE WHEN v_ij < v_ji THEN v_ji ELSE v_ij END AS source_value,
         CASE WHEN v_ij < v_ji THEN v_ij ELSE v_ji END AS target_value
  FROM nonempty
)
"""

DROP_EMPTY_PAIRS_SQL = _with(VALID_MATRICES_CTE, CHORD_PAIRS_CTE) + "SELECT * FROM nonempty"

ORIENT_PAIRS_SQL = _with(VALID_MATRICES_CTE, CHORD_PAIRS_CTE) + "SELECT * FROM oriented"

RANK_CHORDS_SQL = _with(VALID_MATRICES_CTE, CHORD_PAIRS_CTE) + """
SELECT matrix_id, lo, hi, (source_value + target_value) / 2.0 AS mean_value,
       CAST(row_number() OVER (PARTITION BY matrix_id ORDER BY (source_value + target_value) / 2.0 DESC, lo, hi)
            AS INTEGER) AS chord_rank
FROM oriented
"""

COLLABORATIONS_BY_YEAR_SQL = _with(ENTITIES_CTE) + """
, cur_cat AS (
  SELECT * FROM catalog_pages
  QUALIFY row_number() OVER (PARTITION BY graph_id, owner_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
rel AS (
  SELECT graph_id, owner_id, unnest(releases) AS r, generate_subscripts(releases, 1) - 1 AS release_pos FROM cur_cat
),
med AS (
  SELECT graph_id, owner_id, r.title AS title,
         CASE WHEN regexp_matches(r.date, '^[0-9]{4}(-[0-9]{2}-[0-9]{2})?$') THEN CAST(substr(r.date, 1, 4) AS INTEGER) END AS year,
         unnest(r.media) AS m
  FROM rel WHERE release_pos < 100
),
trk AS (SELECT graph_id, owner_id, title, year, unnest(m.tracks) AS t FROM med),
cr AS (
  SELECT graph_id, owner_id, title, year, coalesce(cardinality(t.recording) > 0, false) AS has_recording,
         unnest(t['artist-credit']) AS c
  FROM trk
)
SELECT c.graph_id, c.owner_id AS src, c.c.artist.id AS dst, c.year,
       CAST(count(DISTINCT c.title) + max(CASE WHEN c.title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_titles
FROM cr c
JOIN ents o ON o.graph_id = c.graph_id AND o.id = c.owner_id
JOIN ents d ON d.graph_id = c.graph_id AND d.id = c.c.artist.id
WHERE c.has_recording AND c.c.artist.id IS NOT NULL AND c.c.artist.id <> c.owner_id
GROUP BY ALL
"""

VIEWER_PATHS_SQL = """
WITH ev AS (
  SELECT * FROM hover_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
marked AS (
  SELECT *, lag(occurred_at) OVER (PARTITION BY viewer_id ORDER BY occurred_at, event_id) AS prev_at,
         row_number() OVER (PARTITION BY viewer_id ORDER BY occurred_at, event_id) AS pos
  FROM ev
),
opened AS (
  SELECT *, sum(CASE WHEN prev_at IS NULL OR occurred_at - prev_at > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY viewer_id ORDER BY occurred_at, event_id) AS session_no
  FROM marked
)
SELECT viewer_id, min(occurred_at) OVER s AS session_start, pos - min(pos) OVER s + 1 AS step,
       event_id, occurred_at, graph_id, kind, source_idx, target_idx
FROM opened
WINDOW s AS (PARTITION BY viewer_id, session_no)
"""

ENRICH_PROFILES_SQL = _with(ENTITIES_CTE, CREDITS_CTE, DIRECTED_CTE, NEIGHBOURS_CTE) + """
, vec AS (
  SELECT e.graph_id, e.idx, list(CAST(coalesce(w.weight, 0) AS BIGINT) ORDER BY o.idx) AS colaborations
  FROM ents e JOIN ents o ON o.graph_id = e.graph_id
  LEFT JOIN nb w ON w.graph_id = e.graph_id AND w.id = e.id AND w.other = o.id
  GROUP BY e.graph_id, e.idx
),
cur_pages AS (
  SELECT * FROM catalog_pages
  QUALIFY row_number() OVER (PARTITION BY graph_id, owner_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
titles AS (
  SELECT graph_id, owner_id AS id, coalesce(list_transform(releases[1:100], lambda r: r.title), []) AS record_list
  FROM cur_pages
)
SELECT e.graph_id, e.idx, e.id, e.name, e.country, e.gender, e.type, e.city, v.colaborations,
       coalesce(t.record_list, []) AS record_list, CAST(len(coalesce(t.record_list, [])) AS BIGINT) AS number_releases
FROM ents e JOIN vec v USING (graph_id, idx) LEFT JOIN titles t USING (graph_id, id)
"""

# Track credits of every stored fetch, of its first 100 releases and of all.
FETCH_CREDITS_CTE = """
fetches AS (SELECT DISTINCT fetch_id, graph_id, owner_id, fetched_at, releases FROM catalog_pages),
f_rel AS (
  SELECT fetch_id, graph_id, owner_id, fetched_at, unnest(releases) AS r,
         generate_subscripts(releases, 1) AS place
  FROM fetches
),
f_med AS (SELECT * EXCLUDE (r), r.id AS release_id, r.title AS title, unnest(r.media) AS m FROM f_rel),
f_trk AS (SELECT * EXCLUDE (m), unnest(m.tracks) AS t FROM f_med),
f_cr AS (SELECT * EXCLUDE (t), t.title AS song, t.recording AS recording, unnest(t['artist-credit']) AS c FROM f_trk),
f_credits AS (
  SELECT * EXCLUDE (c), c.artist.id AS credited_id, c.artist.name AS credited_name
  FROM f_cr
  WHERE c.artist.id IS NOT NULL AND c.artist.id <> owner_id AND cardinality(recording) > 0
),
latest AS (
  SELECT fetch_id FROM fetches
  QUALIFY row_number() OVER (PARTITION BY graph_id, owner_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
"""

NEW_COLLABORATIONS_SQL = _with(ENTITIES_CTE, FETCH_CREDITS_CTE) + """,
turns AS (
  SELECT fetch_id, lag(fetch_id) OVER (PARTITION BY graph_id, owner_id ORDER BY fetched_at, fetch_id) AS before FROM fetches
),
shown AS (
  SELECT DISTINCT c.graph_id, c.owner_id, c.fetch_id, c.fetched_at, c.credited_id, c.title
  FROM f_credits c
  JOIN ents o ON o.graph_id = c.graph_id AND o.id = c.owner_id
  JOIN ents d ON d.graph_id = c.graph_id AND d.id = c.credited_id
  WHERE c.place <= 100
)
SELECT s.* FROM shown s JOIN turns t ON t.fetch_id = s.fetch_id
WHERE t.before IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM shown p
  WHERE p.fetch_id = t.before AND p.credited_id = s.credited_id AND p.title IS NOT DISTINCT FROM s.title
)
"""

MISSING_PAGES_SQL = _with(ENTITIES_CTE) + """,
artists AS (SELECT id, count(DISTINCT graph_id) AS n_graphs FROM ents GROUP BY id),
totals AS (
  SELECT owner_id, arg_max(release_count, (fetched_at, fetch_id)) AS total FROM catalog_pages GROUP BY owner_id
),
wanted AS (
  SELECT a.id, a.n_graphs, t.total, unnest(CASE WHEN t.total IS NULL THEN [0] ELSE range(0, t.total, 100) END) AS at
  FROM artists a LEFT JOIN totals t ON t.owner_id = a.id
)
SELECT w.id AS artist_id, CAST(w.at AS INTEGER) AS page_offset, w.n_graphs FROM wanted w
WHERE NOT EXISTS (
  SELECT 1 FROM catalog_pages p
  WHERE p.owner_id = w.id AND p.page_offset = w.at AND len(p.releases) >= least(100, w.total - w.at)
)
"""

NAMESAKE_CORRECTIONS_SQL = _with(ENTITIES_CTE, FETCH_CREDITS_CTE) + """,
listed AS (
  SELECT graph_id, seed_pos, unnest(artists) AS h, generate_subscripts(artists, 1) AS place FROM cur_search
),
hits AS (
  SELECT graph_id, seed_pos, h.id AS id, min(place) AS place, arg_min(coalesce(h.name, chr(0)), place) AS name
  FROM listed WHERE h.id IS NOT NULL GROUP BY ALL
),
worked AS (
  SELECT DISTINCT graph_id, owner_id, credited_id FROM f_credits
  WHERE place <= 100 AND fetch_id IN (SELECT fetch_id FROM latest)
),
supported AS (
  SELECT h.*, (
    SELECT count(*) FROM worked w
    WHERE w.graph_id = h.graph_id AND w.credited_id = h.id AND NOT EXISTS (
      SELECT 1 FROM hits x WHERE x.graph_id = h.graph_id AND x.seed_pos = h.seed_pos AND x.id = w.owner_id
    )
  ) AS support
  FROM hits h
),
best AS (
  SELECT * FROM supported QUALIFY row_number() OVER (PARTITION BY graph_id, seed_pos ORDER BY support DESC, place) = 1
),
taken AS (
  SELECT * FROM supported QUALIFY row_number() OVER (PARTITION BY graph_id, seed_pos ORDER BY place) = 1
)
SELECT b.graph_id, b.seed_pos, f.id AS first_id, f.support AS first_support, b.id AS best_id,
       nullif(b.name, chr(0)) AS best_name, b.support AS best_support
FROM best b JOIN taken f USING (graph_id, seed_pos) WHERE b.id <> f.id
"""

SHARED_SONGS_SQL = _with(ENTITIES_CTE, FETCH_CREDITS_CTE) + """
SELECT c.graph_id, least(owner_id, credited_id) AS a, greatest(owner_id, credited_id) AS b,
       recording['id'] AS song_id, min(song) AS title,
       count(DISTINCT release_id) + max(CAST(release_id IS NULL AS INTEGER)) AS n_releases
FROM f_credits c
JOIN ents o ON o.graph_id = c.graph_id AND o.id = c.owner_id
JOIN ents d ON d.graph_id = c.graph_id AND d.id = c.credited_id
WHERE fetch_id IN (SELECT fetch_id FROM latest) AND recording['id'] IS NOT NULL
GROUP BY ALL
"""

#: Without the name: of several stored names any will do.
SUGGESTED_MEMBERS_SQL = _with(ENTITIES_CTE, FETCH_CREDITS_CTE) + """,
by_member AS (
  SELECT c.graph_id, c.owner_id, c.credited_id,
         count(DISTINCT title) + max(CAST(title IS NULL AS INTEGER)) AS titles
  FROM f_credits c JOIN ents o ON o.graph_id = c.graph_id AND o.id = c.owner_id
  WHERE place <= 100 AND fetch_id IN (SELECT fetch_id FROM latest)
    AND NOT EXISTS (SELECT 1 FROM ents m WHERE m.graph_id = c.graph_id AND m.id = c.credited_id)
  GROUP BY ALL
),
outside AS (
  SELECT graph_id, credited_id AS artist_id, count(*) AS n_members, CAST(sum(titles) AS BIGINT) AS n_titles
  FROM by_member GROUP BY ALL
)
SELECT graph_id, row_number() OVER (PARTITION BY graph_id ORDER BY n_members DESC, n_titles DESC, artist_id) AS suggestion_rank,
       artist_id, n_members, n_titles
FROM outside QUALIFY suggestion_rank <= 10
"""

WHOLE_CATALOGUE_EDGES_SQL = _with(ENTITIES_CTE, FETCH_CREDITS_CTE) + """,
newest AS (
  SELECT DISTINCT owner_id, fetch_id, r.id AS release_id FROM f_rel
  QUALIFY rank() OVER (PARTITION BY owner_id, r.id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
links AS (
  SELECT c.owner_id AS src, c.credited_id AS dst, count(DISTINCT title) + max(CAST(title IS NULL AS INTEGER)) AS n
  FROM f_credits c JOIN newest w
    ON w.owner_id = c.owner_id AND w.fetch_id = c.fetch_id AND w.release_id IS NOT DISTINCT FROM c.release_id
  GROUP BY ALL
)
SELECT s.graph_id, least(src, dst) AS a, greatest(src, dst) AS b, CAST(sum(n) AS BIGINT) AS weight
FROM links JOIN ents s ON s.id = src JOIN ents d ON d.id = dst AND d.graph_id = s.graph_id
GROUP BY ALL
"""
