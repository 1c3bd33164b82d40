"""Tests for receipt folder recovery jobs, verified against the files on disk."""

from hashlib import md5

import pytest

from ledgerloom.plans import refiling
from ledgerloom.plans.collector import start_receipts
from ledgerloom.plans.ledger import init_ledger
from ledgerloom.schemas import LEDGER, RECEIPT_FILES, REGISTRY
from ledgerloom.sources.documents import read_receipt_folder, unpack_receipt_folder
from tests.builders import day, read_file_tree, make_df, order, registration, values
from tests.fakes import document_hosts


def unpack_receipts(spark, layout, contents):
    rows = [
        {"receipt_path": f"/old/{name}", "content": body}
        for name, body in contents.items()
    ]
    unpack_receipt_folder(
        make_df(spark, RECEIPT_FILES, rows), layout.receipt_files, "/old"
    )


def test_restart_overwrites_only_unregistered_files(spark, layout, trace):
    files = {
        "half": b"%P",
        "unreadable": None,
        "damaged": b"%",
        "lost": None,
        "failing": b"%",
    }
    unpack_receipts(
        spark,
        layout,
        {f"A_receipts/{key}_receipt.dat": body for key, body in files.items()},
    )
    orders = [order(key, document_url=f"http://h/{key}") for key in files]
    init_ledger(spark, layout.ledger, make_df(spark, LEDGER, orders))
    registry = make_df(spark, REGISTRY, map(registration, ["damaged", "lost"]))
    start_receipts(spark, layout.receipts, registry)
    responses = {f"http://h/{key}": b"%PDF" for key in files if key != "failing"}

    layout.collector(spark, document_hosts(responses, trace)).run_cycle()

    expected = {**files, "half": b"%PDF", "unreadable": b"%PDF"}
    assert dict(values(read_receipt_folder(spark, layout.receipt_files))) == {
        f"{layout.receipt_files}/A_receipts/{key}_receipt.dat": body
        for key, body in expected.items()
    }
    assert values(layout.read(spark, "failures")) == [("failing",)]


@pytest.mark.parametrize("stopped", [False, True], ids=["in one go", "stopped halfway"])
def test_refiling_does_not_lose_or_overwrite_files(spark, layout, monkeypatch, stopped):
    files = {
        "A/empty": b"",
        "A/twin": b"1",
        "B/twin": b"2",
        "A/taken": b"3",
        "A/claimed": b"4",
    }
    files |= {"N%2F_receipts/taken": b"5"}
    unpack_receipts(spark, layout, {**files, "A/unreadable": None})
    names = [
        "A/empty",
        "A/empty",
        "A/twin",
        "B/twin",
        "A/taken",
        "A/claimed",
        "A/unreadable",
    ]
    names += ["A/missing", "../outside", "N%2F_receipts/claimed"]
    rows = [
        registration("1", n + 1, receipt_path=f"/old/{name}")
        for n, name in enumerate(names)
    ]
    start_receipts(spark, layout.receipts, make_df(spark, REGISTRY, rows))
    orders = make_df(spark, LEDGER, [order("1", "N/")])

    def refile():
        paths = layout
        return refiling.refile_receipts(
            spark, orders, paths.receipts, paths.receipt_files, "/old"
        )

    def move_one_and_crash(moves, folder, original_move=refiling.move_files):
        original_move(moves.limit(1), folder).collect()
        raise RuntimeError("made-up crash")

    if stopped:
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(refiling, "move_files", move_one_and_crash)
            refile()
    report = refile()

    assert values(report, "receipt_path", "action", "file_md5") == [
        ("/old/../outside", "unreadable", None),
        ("/old/A/claimed", "blocked", md5(b"4").hexdigest()),
        ("/old/A/empty", "moved", md5(b"").hexdigest()),
        ("/old/A/missing", "missing", None),
        ("/old/A/taken", "blocked", md5(b"3").hexdigest()),
        ("/old/A/twin", "moved", md5(b"1").hexdigest()),
        ("/old/A/unreadable", "unreadable", None),
        ("/old/B/twin", "blocked", md5(b"2").hexdigest()),
    ]
    for name in ("empty", "twin"):
        files[f"N%2F_receipts/{name}"] = files.pop(f"A/{name}")
    assert read_file_tree(layout.receipt_files) == files
    registry = values(
        layout.read(spark, "registry"), "added_at", "receipt_path", "customer_code"
    )
    assert registry == [
        (day(1), "/old/N%2F_receipts/empty", "N/"),
        (day(2), "/old/N%2F_receipts/empty", "N/"),
        (day(3), "/old/N%2F_receipts/twin", "N/"),
        *((row["added_at"], row["receipt_path"], None) for row in rows[3:]),
    ]
