"""Admission rules on hand-made cases, one resource and role, shared limit 3, tribe T1 asking."""

from datetime import datetime

import pytest

from sprintbook.operators.ledger import ResourceLedger, Row

TS = datetime(2026, 1, 1)


def mask(*sprints):
    m = 0
    for s in sprints:
        m |= 1 << (s - 1)
    return m


def ledger(rows, caps=None):
    led = ResourceLedger(id_base=1000)
    for i, (tribe, sprints) in enumerate(rows, start=1):
        led.load_row(Row(i, tribe, "App", "Dev", "Shared", mask(*sprints), False, TS))
    for tribe, quota in (caps or {}).items():
        led.load_edit_cap(tribe, quota)
    return led


@pytest.mark.parametrize("typ,cap,before,want,status,after", [
    ("Shared", 3, [], (1, 2), "created", (1, 2)),
    ("Shared", 3, [("T1", (1, 2))], (2, 3), "updated", (1, 2, 3)),
    ("Shared", 3, [("T1", (1, 2, 3))], (4,), "over_cap", (1, 2, 3)),
    ("Shared", 3, [("T2", (1,)), ("T3", (1,))], (1,), "created", (1,)),
    ("Shared", 3, [("T2", (1,)), ("T3", (1,)), ("T4", (1,))], (1, 2), "conflict", None),
    ("Dedicated", 6, [("T2", (1,))], (1,), "conflict", None),
    ("Dedicated", 6, [], (1, 2, 3, 4, 5, 6), "created", (1, 2, 3, 4, 5, 6)),
    ("Shared", 0, [], (1,), "over_cap", None),
    ("Shared", 0, [], (), "created", ()),
])
def test_add(typ, cap, before, want, status, after):
    led = ledger(before)
    d = led.add(5, TS, "T1", "App", "Dev", typ, cap, mask(*want))
    assert d.status == status
    mine = [r for r in led.rows.values() if r.tribe == "T1"]
    if after is None:
        assert not mine
    else:
        assert mine[0].mask == mask(*after)


def test_add_conflict_lists_blocked_sprint_only():
    led = ledger([("T2", (1,)), ("T3", (1,)), ("T4", (1,))])
    d = led.add(5, TS, "T1", "App", "Dev", "Shared", 3, mask(1, 2))
    assert d.conflict == mask(1)


def test_add_order_matters():
    # A rejected request uses no quota, so the third add still fits.
    led = ledger([])
    got = [led.add(s, TS, "T1", "App", "Dev", "Shared", 2, mask(*w)).status for s, w in
           [(1, (1,)), (2, (2, 3)), (3, (4,))]]
    assert got == ["created", "over_cap", "updated"]
    assert led.rows[1001].mask == mask(1, 4)


@pytest.mark.parametrize("cap,before,want,status,after", [
    (3, [("T1", (1,))], (2, 3), "updated", (2, 3)),
    (3, [("T1", (1, 2))], (1, 2), "over_cap", (1, 2)),
    (1, [], (1,), "created", (1,)),
    (3, [("T2", (1,))], (1,), "conflict", None),
])
def test_replace(cap, before, want, status, after):
    led = ledger(before)
    d = led.replace(9, TS, "T1", "App", "Dev", "Shared", cap, mask(*want))
    assert d.status == status
    mine = [r for r in led.rows.values() if r.tribe == "T1"]
    if after is None:
        assert not mine
    else:
        assert mine[0].mask == mask(*after)


@pytest.mark.parametrize("before,sent,values,status,after,edited", [
    ([("T1", (1,)), ("T2", (1,))], mask(1), mask(1), "unchanged", (1,), False),
    ([("T1", (1,)), ("T2", (1,))], mask(2), mask(2), "conflict", (1,), False),
    ([("T1", (1,)), ("T2", (1,))], mask(1, 2), mask(2), "updated", (2,), True),
    ([("T1", (1, 2))], mask(3), mask(3), "over_cap", (1, 2), False),
    ([("T1", (1,))], mask(1), 0, "updated", (), True),
])
def test_edit(before, sent, values, status, after, edited):
    led = ledger(before, caps={"T1": 2})
    d = led.edit(9, TS, 1, sent, values)
    assert d.status == status
    assert led.rows[1].mask == mask(*after)
    assert bool(led.rows[1].edited) == edited


def test_edit_unknown_booking_is_not_found():
    assert ledger([]).edit(3, TS, 77, mask(1), mask(1)).status == "not_found"


def test_rejected_requests_change_nothing():
    led = ledger([("T2", (1,)), ("T3", (1,)), ("T4", (1,)), ("T1", (2,))])
    before = {i: r.mask for i, r in led.rows.items()}
    led.add(5, TS, "T1", "App", "Dev", "Shared", 3, mask(1))
    led.replace(6, TS, "T1", "App", "Dev", "Shared", 1, mask(3, 4))
    assert {i: r.mask for i, r in led.rows.items()} == before
    assert not led.touched
