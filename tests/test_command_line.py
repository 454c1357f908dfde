"""End-to-end tests for the CLI. The posted prices are synthetic."""

import json

import pytest

from quoteloom import cli, defaults, schemas
from quoteloom.sources import kafka
from quoteloom.sources.inputs import read_file_stream
from quoteloom.tables.outputs import Outputs
from tests.avro_by_hand import encode_quote
from tests.building import add_stream_file, make_log_record


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_streamed_posts_can_be_queried(tmp_path, capsys):
    now_ms = 1_700_000_000_000
    bodies_by_feed = {
        "quotes": [
            {
                "symbol": "APPL",
                "tradeValue": 12.5,
                "isoDateTime": "2020-01-02T03:04:05.000000Z",
            },
            {
                "symbol": "FILM",
                "tradeValue": 7.25,
                "isoDateTime": "2020-01-02T03:04:05.000000Z",
            },
            {"symbol": "FILM", "tradeValue": 7.5},
        ],
        "leverage": [
            {"symbol": "APPL", "leveragePrice": 1.1},
            {"symbol": "APPL", "leverage": 2.2},
        ],
    }
    for feed, bodies in bodies_by_feed.items():
        posts = [
            (post_id, now_ms + post_id, json.dumps(body))
            for post_id, body in enumerate(bodies)
        ]
        add_stream_file(f"{tmp_path}/{feed}", posts, schemas.POSTS)
    dir_args = [
        f"--{name}-dir={tmp_path}/{name}"
        for name in (*bodies_by_feed, "progress", "output")
    ]
    assert cli.main(["stream", "posts", *dir_args]) == 0

    assert cli.main(["leverage", "APPL", dir_args[-1]]) == 0
    assert json.loads(capsys.readouterr().out) == {"symbol": "APPL", "leverage": 2.2}
    assert cli.main(["leverage", "appl", dir_args[-1]]) == cli.NO_ANSWER

    lookback_args = [dir_args[-1], "--past-minutes=300", f"--now-ms={now_ms + 500}"]
    assert cli.main(["count", "FILM", *lookback_args]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "symbol": "FILM",
        "count": 2,
        "start": "2023-11-14T17:13:20.500Z",
        "end": "2023-11-14T22:13:20.500Z",
    }


def test_service_uses_configured_routes_and_window_width(spark, tmp_path):
    add_stream_file(
        f"{tmp_path}/quotes", [make_log_record(1, "film", 45_000)], schemas.QUOTE_LOG
    )
    add_stream_file(f"{tmp_path}/leverage", [], schemas.LEVERAGE_LOG)
    dir_names = ("quotes", "leverage", "progress", "output")
    dir_args = [f"--{name}-dir={tmp_path}/{name}" for name in dir_names]
    settings = ["--set", 'routes=[["FILM", "films"]]', "--set", "width_ms=60000"]
    assert cli.main(["stream", "logs", *dir_args, *settings]) == 0
    outputs = Outputs(spark, f"{tmp_path}/output")
    assert outputs.routed.read().first().topic == "films"
    assert tuple(outputs.windows.read().first()) == ("film", 0, 60_000, 1)


def test_published_posts_reach_output_topics_with_kafka_options(tmp_path, monkeypatch):
    # Mock the Kafka topics with local directories.
    sent_messages = []
    expected_options = {"kafka.security.protocol": "SSL"}

    def fake_read_topic(spark, servers: str, topic: str, **options: str):
        assert options == expected_options
        topic_messages = [
            message for message in sent_messages if message.topic == topic
        ]
        rows = [
            [message[name] for name in schemas.ENCODED_LOG.names]
            for message in topic_messages
        ]
        add_stream_file(f"{tmp_path}/{topic}", rows, schemas.ENCODED_LOG)
        return read_file_stream(spark, f"{tmp_path}/{topic}", schemas.ENCODED_LOG)

    def fake_send(messages, servers: str, **options: str) -> None:
        assert options == expected_options
        sent_messages.extend(messages.collect())

    monkeypatch.setattr(kafka, "read_topic", fake_read_topic)
    monkeypatch.setattr(kafka, "send", fake_send)
    add_stream_file(
        f"{tmp_path}/quotes",
        [(0, 0, '{"symbol":"APPL","tradeValue":1.5}')],
        schemas.POSTS,
    )
    add_stream_file(f"{tmp_path}/leverage", [], schemas.POSTS)
    input_args = [f"--{name}-dir={tmp_path}/{name}" for name in ("quotes", "leverage")]
    common_args = [
        "broker:9092",
        "--set=quote_schema_id=77",
        "--option=kafka.security.protocol=SSL",
    ]
    for command, *command_args in (["publish", *input_args], ["kafka"]):
        dir_args = [
            f"--{name}-dir={tmp_path}/{command}/{name}"
            for name in ("progress", "output")
        ]
        assert cli.main([command, *common_args, *command_args, *dir_args]) == 0
    assert sent_messages[0].payload == encode_quote(77, "APPL", 1.5, None)
    topics = [defaults.APPL_TOPIC, defaults.TOTALS_TOPIC, defaults.WINDOWS_TOPIC]
    assert sorted(message.topic for message in sent_messages) == [
        *topics,
        defaults.QUOTES_TOPIC,
    ]


def test_run_accepts_parameters_and_writes_result(spark, sample_dir, tmp_path):
    args = ["--set", "places=2", f"--result-dir={tmp_path}/result"]
    assert cli.main(["run", "top_symbols_per_hour", sample_dir, *args]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/result").selectExpr("max(place)").first()[0]
        == 2
    )


def test_run_reports_unknown_parameter(sample_dir):
    with pytest.raises(SystemExit, match="has no size"):
        cli.main(["run", "window_counts", sample_dir, "--set", "size=2"])


def test_list_shows_all_jobs_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.get_available_jobs())
    assert all(line.endswith(".") for line in lines)
