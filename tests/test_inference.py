"""Tests for text model inference. Data and credentials are fake, and no HTTP requests are sent."""

import io
import json
import urllib.error
import uuid
from functools import partial

import pytest

from rxtract.inference import endpoint
from rxtract.inference.batch import BatchedModel, apply_model, run_inference
from rxtract.inference.offline import long_words
from rxtract.plans.inference import served_model_inference
from rxtract.sources.local import create_local_df
from tests.support import write_tables

ENDPOINT_URL = "https://models.example/v1/chat/completions"


class FakeClock:
    """Test double for the time module that advances time without sleeping."""

    def __init__(self):
        self.now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


@pytest.fixture
def clock(monkeypatch):
    monkeypatch.setattr(endpoint, "time", FakeClock())
    return endpoint.time


def make_mock_transport(*statuses):
    """Return a transport that responds with the given HTTP statuses in order, and its call log."""
    calls = []

    def transport(http_request, timeout):
        status = statuses[len(calls)]
        calls.append(http_request)
        if status != 200:
            raise urllib.error.HTTPError(
                http_request.full_url, status, "", {}, io.BytesIO()
            )
        return io.BytesIO(b'{"choices": [{"message": {"content": "[a]"}}]}')

    return transport, calls


def make_client_factory(error_status_by_prompt):
    """Return a factory for clients that get the prompt's length or its configured HTTP error."""

    def transport(http_request, timeout):
        prompt = json.loads(http_request.data)["messages"][0]["content"]
        if status := error_status_by_prompt.get(prompt):
            raise urllib.error.HTTPError(
                http_request.full_url, status, "", {}, io.BytesIO()
            )
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": str(len(prompt))}}]})
        )

    return partial(endpoint.ChatEndpoint, attempts=1, transport=transport)


def test_model_error_or_invalid_reply_fails_only_affected_row(spark):
    replies = {"p:fine": "yes", "p:null": None, "p:number": 5, "p:stray": "\ud800"}
    sentences = ["fine", "null", "number", "stray", "unknown", None]
    df = create_local_df(spark, enumerate(sentences), "id int, sentence string")
    results = sorted(apply_model(df, replies.__getitem__, "p:").collect())
    assert [row[1:3] for row in results] == [
        ("ok", "yes"),
        ("ok", None),
        *[("failed", None)] * 3,
        ("skipped", None),
    ]
    assert "KeyError" in results[4].error


def test_missing_prompt_raises(spark):
    with pytest.raises(Exception, match="the prompt is missing"):
        apply_model(
            spark.range(1).selectExpr("id", "'s' AS sentence"), long_words, None
        ).collect()


def test_sends_each_sentence_once_across_duplicates_and_reruns(
    spark, workspace, tmp_path
):
    def model(request):
        (tmp_path / f"{request}.{uuid.uuid4().hex}").touch()
        return request

    df = spark.range(120).selectExpr("id % 60 AS id", "string(id % 60) AS sentence")
    run_inference(
        workspace, "replies", df, "id", model, "", rows_per_wave=15, stop_after=1
    )
    assert 0 < workspace.read("replies").count() < 30
    for batch_size in (20, 100):
        run_inference(
            workspace,
            "replies",
            df,
            "id",
            model,
            "",
            rows_per_wave=batch_size,
            callers=2,
        )
    assert sorted(
        int(row.reply) for row in workspace.read("replies").collect()
    ) == list(range(60))
    assert sorted(int(call_file.stem) for call_file in tmp_path.iterdir()) == list(
        range(60)
    )


def test_apply_model_supports_streaming_input(spark, tmp_path):
    spark.range(5).selectExpr("id", "'s' AS sentence").write.parquet(
        str(tmp_path / "in")
    )
    stream_df = spark.readStream.schema("id long, sentence string").parquet(
        str(tmp_path / "in")
    )
    writer = apply_model(stream_df, str.upper, "p").writeStream.trigger(
        availableNow=True
    )
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "at")
    ).awaitTermination()
    assert [
        row.reply for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ] == ["PS"] * 5


def test_batched_model_falls_back_to_single_requests_only_for_failed_batches(spark):
    model = BatchedModel(
        lambda requests: [f"{1 / int(r)} of {len(requests)}" for r in requests], 2
    )
    df = create_local_df(
        spark, enumerate(["1", None, "2", "0", "4"]), "id int, sentence string"
    )
    assert [row[1:3] for row in apply_model(df.coalesce(1), model, "").collect()] == [
        ("ok", "1.0 of 2"),
        ("skipped", None),
        ("ok", "0.5 of 2"),
        ("failed", None),
        ("ok", "0.25 of 1"),
    ]


def test_transient_errors_are_retried(clock, monkeypatch):
    monkeypatch.setenv("MODEL_TOKEN", "made-up-token")
    transport, calls = make_mock_transport(503, 429, 200)
    assert (
        endpoint.ChatEndpoint(ENDPOINT_URL, "tiny", "MODEL_TOKEN", transport=transport)(
            "ask"
        )
        == "[a]"
    )
    assert calls[2].get_header("Authorization") == "Bearer made-up-token"
    assert json.loads(calls[2].data)["messages"] == [{"role": "user", "content": "ask"}]


@pytest.mark.parametrize(
    ("statuses", "error"),
    [
        ((400,), urllib.error.HTTPError),
        ((500, 500, 500), endpoint.EndpointUnavailableError),
        ((503, 401), endpoint.EndpointConfigError),
        ((404,), endpoint.EndpointConfigError),
    ],
)
def test_persistent_errors_are_raised(clock, statuses, error):
    transport, calls = make_mock_transport(*statuses)
    with pytest.raises(error):
        endpoint.ChatEndpoint(ENDPOINT_URL, "tiny", attempts=3, transport=transport)(
            "ask"
        )
    assert len(calls) == len(statuses)


def test_rate_limit_is_divided_among_callers(clock):
    model = endpoint.with_rate_limit(str.upper, tokens_per_second=40, callers=4)
    for _ in range(6):
        model("x" * 10 * endpoint.BYTES_PER_TOKEN)
    assert clock.now == pytest.approx(5 * (10 + 10) / 10)


def test_missing_token_writes_nothing_and_rerun_recovers_from_outage(
    spark, tmp_path, workspace
):
    sentences = ["s" * 20_000, "busy", "rejected", None]
    data_dir = write_tables(
        tmp_path,
        annotated_sentences=[
            (i, "test", text, None) for i, text in enumerate(sentences)
        ],
        system_prompts=[("standard", "p:")],
        serving_endpoints=[("baseline_small", "baseline", "hub.tiny", 1, None, True)],
    )
    job = partial(
        served_model_inference,
        spark,
        data_dir,
        url=ENDPOINT_URL,
        namespace=workspace.namespace,
    )

    with pytest.raises(Exception, match="NO_SUCH_TOKEN is not set"):
        job(client=make_client_factory({}), token_variable="NO_SUCH_TOKEN")
    assert not spark.catalog.listTables(workspace.namespace)
    with pytest.raises(
        endpoint.EndpointUnavailableError, match="1 sentences are still open"
    ):
        job(client=make_client_factory({"p:busy": 503, "p:rejected": 400}), callers=2)
    assert sorted(
        row[:3] for row in job(client=make_client_factory({}), callers=2).collect()
    ) == [
        (0, "ok", "20002"),
        (1, "ok", "6"),
        (2, "failed", None),
        (3, "skipped", None),
    ]


def test_served_model_reads_config_from_endpoint_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        annotated_sentences=[(i, "test", "s" * 29, None) for i in range(6)],
        system_prompts=[("standard", "p")],
        serving_endpoints=[("baseline_small", "baseline", "hub.tiny", 1, 100, True)],
    )

    def make_client(url, model_name, token_variable):
        return lambda request: f"{model_name} {endpoint.time.monotonic():.3f}"

    rows = served_model_inference(
        spark, data_dir, url=ENDPOINT_URL, callers=1, client=make_client
    ).collect()
    model_names, timestamps = zip(*(row.reply.split() for row in rows))
    assert model_names == ("hub.tiny",) * 6
    assert max(map(float, timestamps)) - min(map(float, timestamps)) >= 5 * 10 / 100
