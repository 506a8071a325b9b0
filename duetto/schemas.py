"""Declared schemas of the stored inputs.

Every source is read with one of these schemas instead of schema inference, so a
malformed file fails loudly and, for the nested catalogue pages, only the leaf
columns a job needs are read from Parquet (nested column pruning happens at the
scan when the requested schema is narrower than the file's).
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AREA = _struct(("name", STR))

HIT = _struct(
    ("id", STR),
    ("name", STR),
    ("score", INT),
    ("type", STR),
    ("gender", STR),
    ("area", AREA),
    ("begin-area", AREA),
    ("disambiguation", STR),
)

ROSTER_SEEDS = _struct(
    ("graph_id", LONG),
    ("seed_pos", INT),
    ("seed_name", STR),
    ("added_at", TS),
)

SEARCH_RESPONSES = _struct(
    ("request_id", LONG),
    ("graph_id", LONG),
    ("seed_pos", INT),
    ("query", STR),
    ("fetched_at", TS),
    ("ingested_at", TS),
    ("status", INT),
    ("hit_count", INT),
    ("artists", T.ArrayType(HIT)),
)

# The id path of a search response: enough to know which artist a seed resolves to.
SEARCH_RESPONSE_IDS = _struct(
    ("request_id", LONG),
    ("graph_id", LONG),
    ("seed_pos", INT),
    ("fetched_at", TS),
    ("ingested_at", TS),
    ("status", INT),
    ("artists", T.ArrayType(_struct(("id", STR)))),
)

CREDIT = _struct(
    ("name", STR),
    ("joinphrase", STR),
    ("artist", _struct(("id", STR), ("name", STR))),
)

TRACK = _struct(
    ("position", INT),
    ("title", STR),
    ("length", LONG),
    ("recording", T.MapType(STR, STR)),
    ("artist-credit", T.ArrayType(CREDIT)),
)

MEDIUM = _struct(
    ("format", STR),
    ("position", INT),
    ("tracks", T.ArrayType(TRACK)),
)

RELEASE = _struct(
    ("id", STR),
    ("title", STR),
    ("date", STR),
    ("status", STR),
    ("country", STR),
    ("media", T.ArrayType(MEDIUM)),
)

PAGE_HEADER_FIELDS: list[tuple[str, T.DataType]] = [
    ("fetch_id", LONG),
    ("graph_id", LONG),
    ("owner_id", STR),
    ("fetched_at", TS),
    ("ingested_at", TS),
    ("page_offset", INT),
    ("page_limit", INT),
    ("release_count", INT),
]

CATALOG_PAGES = _struct(*PAGE_HEADER_FIELDS, ("releases", T.ArrayType(RELEASE)))

# The credit path reads only what the collaboration count needs: the release
# title and, per track, whether it has a recording and who is credited.
CREDIT_PATH_RELEASE = _struct(
    ("id", STR),
    ("title", STR),
    (
        "media",
        T.ArrayType(
            _struct(
                (
                    "tracks",
                    T.ArrayType(
                        _struct(
                            ("recording", T.MapType(STR, STR)),
                            ("artist-credit", T.ArrayType(_struct(("artist", _struct(("id", STR)))))),
                        )
                    ),
                ),
            )
        ),
    ),
)

CATALOG_PAGES_CREDIT_PATH = _struct(*PAGE_HEADER_FIELDS, ("releases", T.ArrayType(CREDIT_PATH_RELEASE)))

# The credit path with each release's date, for counts split by release year.
DATED_CREDIT_PATH_RELEASE = T.StructType([*CREDIT_PATH_RELEASE.fields, T.StructField("date", STR, True)])

CATALOG_PAGES_DATED_CREDIT_PATH = _struct(*PAGE_HEADER_FIELDS, ("releases", T.ArrayType(DATED_CREDIT_PATH_RELEASE)))

# The listing path reads release ids and titles, and one small leaf of each
# medium so that the number of media can be counted without decoding tracks.
LISTING_RELEASE = _struct(
    ("id", STR),
    ("title", STR),
    ("media", T.ArrayType(_struct(("position", INT)))),
)

CATALOG_PAGES_LISTING = _struct(*PAGE_HEADER_FIELDS, ("releases", T.ArrayType(LISTING_RELEASE)))

# The credit path with the titles of tracks and the stored names of credited artists.
NAMED_CREDIT_PATH_RELEASE = _struct(
    ("id", STR),
    ("title", STR),
    (
        "media",
        T.ArrayType(
            _struct(
                (
                    "tracks",
                    T.ArrayType(
                        _struct(
                            ("title", STR),
                            ("recording", T.MapType(STR, STR)),
                            ("artist-credit", T.ArrayType(_struct(("artist", _struct(("id", STR), ("name", STR)))))),
                        )
                    ),
                ),
            )
        ),
    ),
)

CATALOG_PAGES_NAMED_CREDIT_PATH = _struct(*PAGE_HEADER_FIELDS, ("releases", T.ArrayType(NAMED_CREDIT_PATH_RELEASE)))

# The names path reads only who is credited, and under which names.
NAMES_CREDIT = _struct(("name", STR), ("artist", _struct(("id", STR), ("name", STR))))
NAMES_MEDIUM = _struct(("tracks", T.ArrayType(_struct(("artist-credit", T.ArrayType(NAMES_CREDIT))))))
NAMES_RELEASE = _struct(("media", T.ArrayType(NAMES_MEDIUM)))

CATALOG_PAGES_NAMES = _struct(("owner_id", STR), ("releases", T.ArrayType(NAMES_RELEASE)))

NETWORK_DOCUMENTS = _struct(
    ("doc_id", LONG),
    ("graph_id", LONG),
    ("saved_at", TS),
    ("file_name", STR),
    ("body", STR),
)

# Documents saved from live rosters: graph_id is the roster's.
ROSTER_DOCUMENTS = _struct(
    ("doc_id", LONG),
    ("graph_id", LONG),
    ("saved_at", TS),
    ("body", STR),
)

WEIGHT_MATRICES = _struct(
    ("matrix_id", LONG),
    ("i", INT),
    ("vector", T.ArrayType(LONG)),
)

HOVER_EVENTS = _struct(
    ("event_id", LONG),
    ("viewer_id", STR),
    ("graph_id", LONG),
    ("kind", STR),
    ("source_idx", INT),
    ("target_idx", INT),
    ("occurred_at", TS),
    ("received_at", TS),
)

LABEL_MAPS = _struct(
    ("field", STR),
    ("value", STR),
    ("label", STR),
)

# A stored profile document: {"artists": [profile, ...]}, array position = node index.
PROFILE = _struct(
    ("id", STR),
    ("name", STR),
    ("country", STR),
    ("gender", STR),
    ("type", STR),
    ("city", STR),
    ("colaborations", T.ArrayType(LONG)),
    ("record_list", T.ArrayType(STR)),
    ("number_releases", LONG),
)

NETWORK_DOCUMENT = _struct(("artists", T.ArrayType(PROFILE)))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "roster_seeds": ROSTER_SEEDS,
    "search_responses": SEARCH_RESPONSES,
    "catalog_pages": CATALOG_PAGES,
    "network_documents": NETWORK_DOCUMENTS,
    "roster_documents": ROSTER_DOCUMENTS,
    "weight_matrices": WEIGHT_MATRICES,
    "hover_events": HOVER_EVENTS,
    "label_maps": LABEL_MAPS,
}
