"""Tests for LLM inference. The models, their responses and the API key are all fake."""

import io
import json
import threading
import urllib.error
import urllib.request
from collections import Counter

import pytest
from pyspark import TaskContext

from billflow.operators.classify import Classifier, classify_merchants, live_model
from billflow.operators.inference import ask
from billflow.operators.proposals import batch_names, build_prompts, review_rules
from billflow.queries import classification, dictionary
from billflow.queries.sql import render_sql
from billflow.schemas import MERCHANTS, PROPOSALS
from billflow.session import settings
from billflow.sources.chat import (
    API_KEY_ENV_VAR,
    MODEL_NAME_CONF,
    MODEL_URL_CONF,
    ChatEndpoint,
)
from billflow.sources.saved_replies import with_reply_cache
from billflow.taxonomy import DEFAULT_TAXONOMY
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    make_rules,
    to_tuples,
)


def test_model_is_called_once_per_unmatched_merchant(spark, tmp_path):
    def chat(prompt, max_tokens):
        name = prompt.splitlines()[-1]
        with open(tmp_path / name, "a") as call_log:
            call_log.write(f"{max_tokens};")
        return {"飞驰单车": '"交通"，因为是单车', "康泰药房": "医疗"}[name]

    names = ["北门面馆", "飞驰单车", "康泰药房", "超时小铺"]
    classifier = Classifier(
        make_rules(spark, ("面馆", "餐饮")), model=live_model(lambda: chat)
    )
    result_df = classify_merchants(
        make_df(spark, "counterparty STRING", zip(names)), classifier
    )
    expected = list(
        zip(names, ["餐饮", "交通", "其他", None], ["rule", "model", "model", "none"])
    )
    for _ in range(2):
        assert_same_rows(result_df, expected)
    calls = {file.name: file.read_text() for file in tmp_path.iterdir()}
    assert calls == dict.fromkeys(names[1:], "16;")


def test_calls_run_concurrently_with_bounded_prompts_per_task(spark):
    def create_client():
        barrier = threading.Barrier(3, timeout=20)

        def chat(prompt, max_tokens):
            barrier.wait()
            return str(TaskContext.get().partitionId())

        return chat

    prompts_df = spark.range(30).selectExpr("string(id) AS prompt")
    replies_df = ask(prompts_df, create_client, prompts_per_task=6, calls_per_task=3)
    assert Counter(to_tuples(replies_df)) == dict.fromkeys(zip("01234"), 6)


def test_cached_replies_are_reused_and_failed_calls_are_retried(spark, tmp_path):
    def classify_with_replies(replies):
        model = live_model(lambda: lambda prompt, _: replies[prompt.splitlines()[-1]])
        classifier = Classifier(
            make_rules(spark), model=with_reply_cache(model, str(tmp_path))
        )
        names_df = make_df(spark, "counterparty STRING", zip(["飞驰单车", "云海酒店"]))
        return dict(
            to_tuples(
                classify_merchants(names_df, classifier), "counterparty", "main_cat"
            )
        )

    assert classify_with_replies({"飞驰单车": "交通"}) == {
        "飞驰单车": "交通",
        "云海酒店": None,
    }
    rerun_labels = classify_with_replies({"飞驰单车": "娱乐", "云海酒店": "住宿"})
    assert rerun_labels == {"飞驰单车": "交通", "云海酒店": "住宿"}


def test_draft_prompts_include_names_labels_and_response_format(spark):
    merchants_df = make_df(
        spark, MERCHANTS, enumerate(["丙店", "甲店", "乙店", "甲店"])
    )
    prompts = dict(
        to_tuples(build_prompts(batch_names(merchants_df, size=2), DEFAULT_TAXONOMY))
    )
    assert prompts[1].endswith("\n丙店\n乙店")
    assert prompts[2].endswith(":\n甲店")
    assert all(
        part in prompts[1] for part in [*DEFAULT_TAXONOMY.labels, "JSON", '"keywords"']
    )


def test_review_prompt_includes_latest_draft_and_guidelines(spark):
    drafts = [
        (1, 1, "draft", "old"),
        (2, 1, "draft", "```\nnew\n```"),
        (3, 1, "draft", None),
    ]
    proposals_df = make_df(spark, PROPOSALS, [*drafts, (4, 2, "draft", None)])
    reviews_df = review_rules(
        proposals_df, DEFAULT_TAXONOMY, lambda: lambda text, _: text, ["Mine."]
    )
    ((proposal_id, batch_id, stage, prompt),) = to_tuples(reviews_df)
    assert (proposal_id > 4, batch_id, stage) == (True, 1, "review")
    assert prompt.endswith(":\nnew\n")
    assert "- Mine.\n" in prompt
    assert "超市" in prompt


def test_no_model_labels_or_proposals_without_endpoint(spark, awkward_dir):
    reference_rows = (
        connect_duckdb(awkward_dir).execute(render_sql("classify_merchants")).fetchall()
    )
    expected = [
        row if row[2] == "rule" else (row[0], None, "none") for row in reference_rows
    ]
    assert_same_rows(
        classification.classify_by_live_model(spark, awkward_dir), expected
    )
    for query in (dictionary.propose_rules_by_model, dictionary.review_rules_by_model):
        assert set(to_tuples(query(spark, awkward_dir), "outcome")) == {("no_reply",)}


def test_executors_call_endpoint_from_session_config(spark, awkward_dir, tmp_path):
    def stub_endpoint(content):
        """Stub the endpoint with a local file, so every request gets the same response."""
        (tmp_path / "chat").mkdir(exist_ok=True)
        response = {"choices": [{"message": {"content": content}}]}
        (tmp_path / "chat" / "completions").write_text(json.dumps(response))
        return settings(
            spark, {MODEL_URL_CONF: tmp_path.as_uri(), MODEL_NAME_CONF: "small"}
        )

    with stub_endpoint("教育。"):
        classified_df = classification.classify_by_live_model(spark, awkward_dir)
    assert set(to_tuples(classified_df.where("source != 'rule'"), "main_cat")) == {
        ("教育",)
    }
    with stub_endpoint("{}"):
        for query in (
            dictionary.propose_rules_by_model,
            dictionary.review_rules_by_model,
        ):
            assert set(to_tuples(query(spark, awkward_dir), "outcome")) == {("usable",)}


@pytest.fixture
def server(monkeypatch):
    """Mock an HTTP server that returns the given status codes in order and records requests."""

    def mock_responses(*statuses):
        def urlopen(request, timeout):
            requests.append(request)
            if (status := statuses[len(requests) - 1]) != 200:
                raise urllib.error.HTTPError(request.full_url, status, "", None, None)
            return io.BytesIO(
                json.dumps({"choices": [{"message": {"content": "餐饮"}}]}).encode()
            )

        requests = []
        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        return (
            requests,
            ChatEndpoint("https://model.invalid/v1/", "small", first_pause=0)(),
        )

    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    return mock_responses


def test_retries_transient_http_errors(server):
    requests, chat = server(429, 503, 200)
    assert chat("which?", 16) == "餐饮"
    assert requests[-1].full_url == "https://model.invalid/v1/chat/completions"
    assert requests[-1].get_header("Authorization") == "Bearer made-up-key"
    assert json.loads(requests[-1].data) == {
        "model": "small",
        "temperature": 0,
        "max_tokens": 16,
        "messages": [{"role": "user", "content": "which?"}],
    }


def test_does_not_retry_unauthorized_request(server):
    requests, chat = server(401)
    with pytest.raises(urllib.error.HTTPError):
        chat("which?", None)
    assert len(requests) == 1
