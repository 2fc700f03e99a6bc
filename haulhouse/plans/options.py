"""Options shared by the load jobs."""

from dataclasses import dataclass

from haulhouse.model.table import Table
from haulhouse.sources.buckets import BucketSpec


@dataclass(frozen=True)
class LoadOptions:
    """Options for enforcing constraints during a refresh and for bucketing the large tables.

    If ``strict``, a constraint violation fails the refresh before it commits; otherwise the violation is logged
    and recorded in the store's notes. If ``buckets`` is set, shipments and their links, or the fact table and
    its bridge tables, are bucketed so that they join without a shuffle. This makes the load more expensive
    and every later report cheaper.
    """

    strict: bool = True
    buckets: int | None = None

    def buckets_of(self, table: Table) -> BucketSpec | None:
        """Return the bucket spec for ``table``, or None if it is not bucketed."""
        is_keyed_by_shipment = table.key[0] in ("shipment_id", "shipment_key")
        return (
            BucketSpec(table.key[0], self.buckets)
            if self.buckets and is_keyed_by_shipment
            else None
        )


STRICT = LoadOptions()
LENIENT = LoadOptions(strict=False)
