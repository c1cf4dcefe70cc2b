"""Client for sending bulk actions from a single Spark task. Depends only on the standard library."""

import json
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Takes a payload and returns the HTTP status and response body.
Transport = Callable[[bytes], tuple[int, bytes]]

# Throttled or temporarily unavailable.
RETRYABLE_STATUSES = (429, 502, 503, 504)
PAYLOAD_TOO_LARGE = 413
# Assigned to an action that is skipped because an earlier action on the same document failed.
FAILED_DEPENDENCY = 424


class Action(NamedTuple):
    """A bulk update or delete, with its NDJSON lines in ``payload``."""

    index_name: str
    doc_id: str
    action: str
    payload: bytes


class Outcome(NamedTuple):
    """The final result of an action. ``error`` is set only on failure."""

    index_name: str
    doc_id: str
    action: str
    status: int
    attempts: int
    error: str | None


@dataclass(frozen=True)
class HttpTransport:
    """Posts payloads to the bulk endpoint of the search cluster at ``url``."""

    url: str
    headers: dict[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 120.0

    def __call__(self, payload: bytes) -> tuple[int, bytes]:
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/_bulk", payload, headers, method="POST"
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as http_error:
            return http_error.code, http_error.read()


@dataclass(frozen=True)
class BulkClient:
    """Sends actions in size-limited batches and retries those that the cluster throttles.

    At most ``connections`` tasks send concurrently, regardless of Spark cluster size, and each handles about
    ``bytes_per_task``.
    """

    transport: Transport
    connections: int = 8
    max_bytes: int = 5_000_000
    max_attempts: int = 6
    first_pause_seconds: float = 1.0
    bytes_per_task: int = 256 * 2**20

    def send(self, actions: Iterable[Action]) -> Iterator[list[Outcome]]:
        """Send the actions and yield the outcomes of each batch. Raises if the cluster stays unreachable.

        Once an action fails, later actions on the same document are skipped.
        """
        failed_keys = set()
        for batch in self._requests(actions):
            to_send = [
                action for action in batch if _document_key(action) not in failed_keys
            ]
            skipped = [
                action for action in batch if _document_key(action) in failed_keys
            ]
            outcomes = self._deliver(to_send) if to_send else []
            failed_keys.update(
                _document_key(outcome) for outcome in outcomes if outcome.error
            )
            yield outcomes + [
                _build_outcome(action, FAILED_DEPENDENCY, 0, "an earlier action failed")
                for action in skipped
            ]

    def _requests(self, actions: Iterable[Action]) -> Iterator[list[Action]]:
        """Batch actions by size, with at most one per document because retries can reorder a batch."""
        batch, batch_bytes = {}, 0
        for action in actions:
            if _document_key(action) in batch or (
                batch and batch_bytes + len(action.payload) > self.max_bytes
            ):
                yield list(batch.values())
                batch, batch_bytes = {}, 0
            batch[_document_key(action)] = action
            batch_bytes += len(action.payload)
        if batch:
            yield list(batch.values())

    def _deliver(self, actions: list[Action], attempt: int = 1) -> list[Outcome]:
        can_retry = attempt < self.max_attempts
        try:
            status, body = self.transport(
                b"".join(action.payload for action in actions)
            )
        except OSError:
            if not can_retry:
                raise
            return self._retry(actions, attempt)
        if status == PAYLOAD_TOO_LARGE and len(actions) > 1:
            midpoint = len(actions) // 2
            return self._deliver(actions[:midpoint], attempt) + self._deliver(
                actions[midpoint:], attempt
            )

        outcomes, to_retry = [], []
        for action, (item_status, error) in zip(
            actions, _parse_item_results(status, body, len(actions)), strict=True
        ):
            if item_status in RETRYABLE_STATUSES and can_retry:
                to_retry.append(action)
            else:
                outcomes.append(_build_outcome(action, item_status, attempt, error))
        return outcomes + self._retry(to_retry, attempt) if to_retry else outcomes

    def _retry(self, actions: list[Action], attempt: int) -> list[Outcome]:
        """Retry with exponential backoff, adding jitter so that tasks do not all retry at once."""
        time.sleep(
            self.first_pause_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
        )
        return self._deliver(actions, attempt + 1)


def _document_key(item: Action | Outcome) -> tuple[str, str]:
    return item.index_name, item.doc_id


def _build_outcome(
    action: Action, status: int, attempts: int, error: str | None
) -> Outcome:
    return Outcome(*_document_key(action), action.action, status, attempts, error)


def _parse_item_results(
    status: int, body: bytes, n_actions: int
) -> list[tuple[int, str | None]]:
    """Return the status and error of each action. A request-level error applies to all actions."""
    if status != 200:
        return [(status, body.decode(errors="replace") or f"HTTP {status}")] * n_actions
    results = [result for item in json.loads(body)["items"] for result in item.values()]
    return [
        (result["status"], json.dumps(result["error"]) if "error" in result else None)
        for result in results
    ]
