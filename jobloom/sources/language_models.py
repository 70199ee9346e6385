"""Models for ``infer`` and ``LiveModel``: a model server client and an input validation probe.

Each is a picklable callable that takes one prompt and returns a reply.
"""

import json
import urllib.request
from dataclasses import dataclass


@dataclass(frozen=True)
class ChatCompletionsClient:
    """Client for a chat-completions endpoint, such as those of Ollama, vLLM and llama.cpp.

    ``url`` is the server's base URL, such as ``http://localhost:11434/v1``. It is resolved on
    the executors, so ``localhost`` refers to a server co-located with each executor.
    """

    url: str
    model_name: str
    system_prompt: str
    timeout_seconds: float = 300

    def __call__(self, prompt: str) -> str:
        body = {
            "model": self.model_name,
            "messages": [
                {"role": "system", "content": self.system_prompt},
                {"role": "user", "content": prompt},
            ],
            "response_format": {"type": "json_object"},
        }
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/chat/completions",
            data=json.dumps(body).encode(),
            headers={"Content-Type": "application/json"},
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


class LengthProbe:
    """Dummy model that returns the prompt length as JSON. Raises if it is empty or contains '<'."""

    def __call__(self, prompt: str) -> str:
        if not prompt or "<" in prompt:
            raise ValueError("The input is empty or may hold markup.")
        return f' {{"chars":{len(prompt)}}}\n'
