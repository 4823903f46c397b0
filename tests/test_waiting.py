"""Test that concurrent steps and tasks avoid unnecessary blocking."""

import socket
import time
from unittest.mock import Mock, call

import pytest

from tabscout import runtime
from tabscout.operators import corpus, quality, records
from tests.support import at, write_table

TIMEOUT_SECONDS = 600


def test_kernel_disables_tcp_delays_before_reading_input(monkeypatch):
    tcp_socket = Mock()
    with socket.socket(socket.AF_UNIX) as unix_socket:
        assert unix_socket in runtime._connections.__wrapped__()
        monkeypatch.setattr(runtime, "_connections", lambda: [unix_socket, tcp_socket])
        monkeypatch.setattr(records, "settle_worker", lambda: None)
        rows, calls = records._run_kernel(
            lambda rows: (rows, list(tcp_socket.setsockopt.mock_calls)), [1, 2]
        )
    assert rows == [1, 2]
    assert calls == [
        call(socket.IPPROTO_TCP, option, True)
        for option in (socket.TCP_NODELAY, socket.TCP_QUICKACK)
    ]


def test_background_action_error_propagates_when_result_is_not_awaited(spark):
    with pytest.raises(ZeroDivisionError), runtime.meanwhile(spark, lambda: 1 / 0):
        pass


@pytest.mark.parametrize(
    ("name", "owner", "scan"),
    [
        ("hot", corpus.HotKeys, "find"),
        ("stats", corpus, "column_stats"),
        ("targets", corpus, "target_summary"),
    ],
)
def test_concurrent_steps_share_single_corpus_scan(
    spark, monkeypatch, name, owner, scan
):
    def slow_scan(*_):
        time.sleep(1)
        return spark.range(1)

    monkeypatch.setattr(owner, scan, mock_scan := Mock(side_effect=slow_scan))
    monkeypatch.setattr(corpus.Corpus, "with_labels", Mock())
    shared_corpus = corpus.Corpus(spark.range(1), spark.range(1), 1)
    first, *others = runtime.run_concurrently(
        spark, [lambda: getattr(shared_corpus, name)] * 3
    )
    assert mock_scan.call_count == 1 and all(result is first for result in others)
