"""Client for language models served through a chat-completions HTTP API."""

from __future__ import annotations

import json
import logging
import os
import time
import urllib.error
import urllib.request
from dataclasses import dataclass

from pyspark.sql import SparkSession

from billflow.operators.inference import ChatFn, ChatFactory

MODEL_URL_CONF = "spark.billflow.model.url"
MODEL_NAME_CONF = "spark.billflow.model.name"

# Read on the executors, so the API key never appears in a query plan or a pickled task.
API_KEY_ENV_VAR = "BILLFLOW_MODEL_KEY"


@dataclass(frozen=True)
class ChatEndpoint:
    """A model endpoint. Implements `ChatFactory`: calling it returns a chat function."""

    url: str
    model: str
    timeout: float = 60.0
    attempts: int = 3
    first_pause: float = 1.0

    def __call__(self) -> ChatFn:
        return self._complete

    def _complete(self, prompt: str, max_tokens: int | None) -> str | None:
        """Request a completion at temperature 0, retrying transient errors with backoff."""
        for attempt in range(self.attempts - 1):
            try:
                return self._post(prompt, max_tokens)
            except OSError as error:
                if not _is_transient_error(error):
                    raise
                time.sleep(self.first_pause * 2**attempt)
        return self._post(prompt, max_tokens)

    def _post(self, prompt: str, max_tokens: int | None) -> str | None:
        messages = [{"role": "user", "content": prompt}]
        body = {"model": self.model, "temperature": 0, "messages": messages}
        if max_tokens is not None:
            body["max_tokens"] = max_tokens
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/chat/completions",
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def get_session_endpoint(spark: SparkSession) -> ChatFactory:
    """Return the endpoint configured on the session.

    If none is configured, return a no-op client that sends nothing, so every call counts as failed.
    """
    if url := spark.conf.get(MODEL_URL_CONF, None):
        return ChatEndpoint(url, spark.conf.get(MODEL_NAME_CONF))
    logging.getLogger(__name__).warning(
        "%s is not set, so no model will answer", MODEL_URL_CONF
    )
    return lambda: _noop_chat


def _noop_chat(prompt: str, max_tokens: int | None) -> None:
    return None


def _is_transient_error(error: OSError) -> bool:
    return (
        not isinstance(error, urllib.error.HTTPError)
        or error.code == 429
        or error.code >= 500
    )
