"""Small made-up inputs in the stored nested shapes."""

from __future__ import annotations

import datetime as dt

from duetto import schemas

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def track(credits, recording=None):
    """A track crediting the given artist ids; ``recording`` defaults to a non-empty map."""
    rec = {"id": "rec"} if recording is None else recording
    return (None, None, None, rec, [(None, None, (c, None)) for c in credits])


def release(title, *tracks, media=None):
    if media is None:
        media = [(None, None, list(tracks))]
    return (f"rel-{title}", title, None, None, None, media)


def page(fetch_id, graph_id, owner, releases, fetched=0.0, ingested=None, offset=0, limit=100, reported=None):
    ingested = fetched if ingested is None else ingested
    return (
        fetch_id,
        graph_id,
        owner,
        at(fetched),
        at(ingested),
        offset,
        limit,
        len(releases) if reported is None else reported,
        releases,
    )


def hit(artist_id, name=None, type_="Person", gender="female", area="Land", city="Town"):
    return (artist_id, name or artist_id, 100, type_, gender, (area,), None if city is None else (city,), None)


def response(request_id, graph_id, seed_pos, hits, fetched=0.0, ingested=None, status=200):
    ingested = fetched if ingested is None else ingested
    return (request_id, graph_id, seed_pos, "q", at(fetched), at(ingested), status, len(hits or []), hits)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CATALOG_PAGES)


def responses_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SEARCH_RESPONSES)


def write_tables(spark, folder, **tables):
    """Write made-up tables as ``<folder>/<name>.parquet``."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
