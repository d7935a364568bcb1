"""Row ids for output tables that stay the same when a job reruns or a batch is replayed."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def row_id(*identity: Column) -> Column:
    """A UUID-shaped id (8-4-4-4-12 lower-case hex) derived from the given columns.

    The id is an MD5 of the columns serialised as one JSON object, so it depends only on the
    row's identity (for a ride: vehicle, fix time and arrival order) and a replay writes the same
    id again. Distinct identities give distinct ids barring an MD5 collision.
    """
    digest = F.md5(F.to_json(F.struct(*identity), {"ignoreNullFields": "false"}))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def random_row_id() -> Column:
    """A random UUID per row; changes when a batch is recomputed, so only for one-shot writes."""
    return F.uuid()
