"""An HTTP chat-completions client factory.

``chat_client_factory`` returns a picklable factory; each executor task
calls it once to get a client.  Endpoint, key and model come from the
caller; TLS verification stays on.  ``transport`` can be replaced (for
example in tests) by any callable ``(url, headers, body_bytes, timeout) ->
(status, body_text)``.
"""

from __future__ import annotations

import json
import urllib.request
from dataclasses import dataclass, field
from typing import Callable


def urllib_transport(url: str, headers: dict, body: bytes, timeout: float) -> tuple[int, str]:
    req = urllib.request.Request(url, data=body, headers=headers, method="POST")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.status, resp.read().decode("utf-8")


class ChatHTTPError(RuntimeError):
    pass


@dataclass
class ChatClient:
    url: str
    model: str
    api_key: str | None = None
    timeout: float = 60.0
    headers: dict = field(default_factory=dict)
    transport: Callable = urllib_transport

    def complete(self, messages, max_tokens=None, temperature=None, options=None) -> str:
        body = {"model": self.model, "messages": messages}
        if max_tokens is not None:
            body["max_tokens"] = max_tokens
        if temperature is not None:
            body["temperature"] = temperature
        headers = {"Content-Type": "application/json", **self.headers}
        for k, v in (options or {}).items():
            if k == "headers":
                headers.update(v)
            else:
                body[k] = v
        if self.api_key:
            headers["Authorization"] = f"Bearer {self.api_key}"
        status, text = self.transport(self.url, headers, json.dumps(body).encode("utf-8"),
                                      self.timeout)
        if status != 200:
            raise ChatHTTPError(f"status {status}: {text[:200]}")
        reply = json.loads(text)
        return reply["choices"][0]["message"]["content"]


@dataclass
class chat_client_factory:
    """Picklable factory of ``ChatClient`` (one per task)."""
    url: str
    model: str
    api_key: str | None = None
    timeout: float = 60.0
    headers: dict = field(default_factory=dict)
    transport: Callable = urllib_transport

    def __call__(self) -> ChatClient:
        return ChatClient(self.url, self.model, self.api_key, self.timeout,
                          dict(self.headers), self.transport)


@dataclass
class payload_sender_factory:
    """Picklable factory of functions that post a ready JSON body and return the reply's body."""
    url: str
    headers: dict = field(default_factory=dict)
    timeout: float = 60.0
    transport: Callable = urllib_transport

    def __call__(self) -> Callable[[str], str]:
        headers = {"Content-Type": "application/json", **self.headers}

        def send(payload: str) -> str:
            status, text = self.transport(self.url, headers, payload.encode("utf-8"), self.timeout)
            if status != 200:
                raise ChatHTTPError(f"status {status}: {text[:200]}")
            return text

        return send
