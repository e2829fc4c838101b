"""Admission rules for one resource in one quarter.

Requests must be decided in arrival order and each decision sees the bookings left by the
accepted ones before it, so the decision itself is a sequential fold. No rule looks past
one (quarter, resource) pair, which makes that pair the unit of parallelism: Spark shuffles
requests and bookings by it and runs this fold once per pair. The same class backs the
batch replay and the streaming job, so both give identical answers.

Masks hold sprint sets: bit ``i - 1`` is sprint ``i``.
"""

from __future__ import annotations

from dataclasses import dataclass

SHARED = "Shared"
DEDICATED = "Dedicated"
DEFAULT_SHARED_CAP = 3


def popcount(mask: int) -> int:
    return mask.bit_count()


def same(a, b) -> bool:
    """Equality where NULL matches nothing, as in SQL."""
    return a is not None and b is not None and a == b


def effective_type(value: str | None) -> str:
    """Trimmed type; NULL or blank reads as Shared."""
    text = (value or "").strip()
    return text or SHARED


@dataclass
class Row:
    id: int
    tribe: str | None
    app: str | None
    role: str | None
    type: str | None
    mask: int
    edited: bool | None
    updated_at: object


@dataclass
class Decision:
    status: str
    booking_id: int | None = None
    cap: int | None = None
    conflict: int | None = None
    sprints: int | None = None
    dedicated: bool | None = None


class ResourceLedger:
    """Booking rows of one (quarter, resource) and the three admission policies over them."""

    def __init__(self, id_base: int, shared_cap: int = DEFAULT_SHARED_CAP):
        self.rows: dict[int, Row] = {}
        self.edit_caps: dict[str, int] = {}
        self.touched: set[int] = set()
        self.id_base = id_base
        self.shared_cap = shared_cap
        self.last_seq: int | None = None

    def load_row(self, row: Row) -> None:
        self.rows[row.id] = row

    def load_edit_cap(self, tribe: str, quota: int) -> None:
        self.edit_caps[tribe] = quota

    def _tribe_rows(self, tribe, role=None, by_role=False) -> list[Row]:
        return sorted((r for r in self.rows.values()
                       if same(r.tribe, tribe) and (not by_role or same(r.role, role))), key=lambda r: r.id)

    def _others_mask(self, tribe) -> int:
        mask = 0
        for r in self.rows.values():
            if r.tribe is not None and tribe is not None and r.tribe != tribe:
                mask |= r.mask
        return mask

    def _insert(self, seq: int, tribe, app, role, typ, mask, ts) -> Row:
        row = Row(self.id_base + seq, tribe, app, role, typ, mask, False, ts)
        self.rows[row.id] = row
        self.touched.add(row.id)
        return row

    def add(self, seq, ts, tribe, app, role, typ, cap, want) -> Decision:
        """OR requested sprints into the tribe's row for this role, under sharing limits and quota."""
        dedicated = typ == DEDICATED
        scope = [r for r in self.rows.values() if role is not None and r.role == role] if role is not None else []
        mine = [r for r in scope if tribe is not None and r.tribe == tribe]
        target = min(mine, key=lambda r: r.id) if mine else None
        current = target.mask if target else None
        tribe_has = 0
        already = 0
        for r in mine:
            tribe_has |= r.mask
            already += popcount(r.mask)
        new = want & ~tribe_has
        limit = 1 if dedicated else self.shared_cap
        clash = 0
        if new:
            for bit in range(6):
                b = 1 << bit
                if new & b:
                    held = 0
                    for r in scope:
                        if r.mask & b:
                            held += 1
                    if held >= limit:
                        clash |= b
        if clash:
            return Decision("conflict", target.id if target else None, None, clash, current, dedicated)
        if already + popcount(new) > cap:
            return Decision("over_cap", target.id if target else None, cap, 0, current)
        if target is not None:
            target.mask |= want
            target.type = typ
            target.updated_at = ts
            self.touched.add(target.id)
            return Decision("updated", target.id, cap, 0, target.mask)
        row = self._insert(seq, tribe, app, role, typ, want, ts)
        return Decision("created", row.id, cap, 0, row.mask)

    def replace(self, seq, ts, tribe, app, role, typ, cap, want) -> Decision:
        """Set the tribe's sprints on this resource to exactly ``want``, under exclusivity and a fair share."""
        mine = self._tribe_rows(tribe)
        target = mine[0] if mine else None
        current = target.mask if target else None
        dedicated = typ == DEDICATED
        clash = want & self._others_mask(tribe)
        if clash:
            return Decision("conflict", target.id if target else None, None, clash, current, dedicated)
        already = sum(popcount(r.mask) for r in mine)
        if already + popcount(want) > cap:
            return Decision("over_cap", target.id if target else None, cap, 0, current)
        if target is not None:
            target.mask = want
            target.updated_at = ts
            self.touched.add(target.id)
            return Decision("updated", target.id, cap, 0, target.mask)
        row = self._insert(seq, tribe, app, role, typ, want, ts)
        return Decision("created", row.id, cap, 0, row.mask)

    def edit(self, seq, ts, booking_id, sent, values) -> Decision:
        """Patch the sent flags of one booking; no-ops are skipped, accepted edits mark it edited."""
        row = self.rows.get(booking_id) if booking_id is not None else None
        if row is None:
            return Decision("not_found")
        want = (row.mask & ~sent) | (values & sent)
        typ = effective_type(row.type)
        dedicated = typ == DEDICATED
        if want == row.mask:
            return Decision("unchanged", row.id, None, None, row.mask)
        clash = want & self._others_mask(row.tribe)
        if clash:
            return Decision("conflict", row.id, None, clash, row.mask, dedicated)
        quota = self.edit_caps.get(row.tribe, 0) if row.tribe is not None else 0
        cap = max(quota, 6) if dedicated else quota
        if popcount(want) > cap:
            return Decision("over_cap", row.id, cap, 0, row.mask)
        row.mask = want
        row.edited = True
        row.updated_at = ts
        self.touched.add(row.id)
        return Decision("updated", row.id, cap, 0, row.mask)
