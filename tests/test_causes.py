"""Tests that errors record their cause and redact secrets. All hosts and credentials are fake."""

import socket
import ssl

import pytest

from ledgerloom.plans import audits, importer
from ledgerloom.plans.ledger import init_ledger
from ledgerloom.queries import receipts, receipts_sql
from ledgerloom.schemas import LEDGER, LONG, REQUESTS, build_schema
from ledgerloom.sources.causes import describe_error
from ledgerloom.sources.order_api import OrderApi, PasswordLogin
from ledgerloom.sources.transport import Response, Transport
from tests.builders import make_df, order, values
from tests.comparison import assert_matches_sql
from tests.fakes import document_hosts


@pytest.mark.parametrize(
    "message, described",
    [
        ("", "OSError"),
        ("http://kim:p@ss@h/a?sig=1 is down", "OSError: http://***@h/a?*** is down"),
        ("sent Bearer abc.def", "OSError: sent Bearer ***"),
        ('{"user_password": "a b"} refused', 'OSError: {"user_password": ***} refused'),
        ("it was made-up", "OSError: it was ***"),
    ],
)
def test_secrets_are_redacted(message, described):
    assert describe_error(OSError(message), "made-up", None) == described


def test_first_download_failures_log_distinct_error_types(spark, layout, trace):
    responses = {
        "http://h/gaierror": socket.gaierror(-2, "Name or service not known"),
        "http://h/SSLCertVerificationError": ssl.SSLCertVerificationError("expired"),
        "http://kim:made-up@h/KeyError": KeyError("made-up"),
        "http://h/OSError": b"for a name that is too long",
    }
    orders = [
        order(url.split("/")[-1], "x" * 300, document_url=url) for url in responses
    ]
    init_ledger(spark, layout.ledger, make_df(spark, LEDGER, orders))
    for _ in range(2):
        layout.collector(spark, document_hosts(responses, trace)).run_cycle()

    log = values(audits.error_log(spark, layout), "subject", "message")

    assert len(log) == 4 and all(
        message.startswith(f"{error_type}: ") for error_type, message in log
    )
    assert "made-up" not in repr(log)


@pytest.mark.parametrize(
    "failing, cause", [("login", "login_failed"), ("orders", "no_reply")]
)
def test_failed_poll_logs_error_with_credentials_redacted(
    spark, layout, failing, cause
):
    def send(request):
        if request.url == failing:
            raise ValueError(
                f"cannot send {request.body} with {list(request.headers.values())}"
            )
        return Response(200, b'{"access_token": "made-up-token"}')

    api = OrderApi(
        "orders", PasswordLogin("login", "kim", "made-up-word"), Transport.using(send)
    )
    polls_df = make_df(
        spark, build_schema(REQUESTS, poll_id=LONG), [{"poll_id": 1, "body": "{}"}]
    )
    importer.poll_api(spark, polls_df, api, layout.landing, layout.poll_log)

    [entry] = audits.error_log(spark, layout).collect()

    assert (entry.stage, entry.subject, entry.cause) == ("import", "1", cause)
    assert (
        entry.message.startswith("ValueError: cannot send")
        and "made-up" not in entry.message
    )


def test_full_run_error_log_matches_sql(spark, data_root):
    log_df = receipts.run_error_log(spark, str(data_root / "sf0.01"))
    assert_matches_sql(
        log_df.drop("message"), receipts_sql.ERROR_CAUSES, data_root / "sf0.01"
    )
    assert all(message for (message,) in values(log_df, "message"))
