"""Send one HTTP GET request per row from the executors."""

from __future__ import annotations

import http.client
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 30
NOT_SENT = "not_sent"
_RESPONSE_SCHEMA = pa.schema(
    {
        "reached": pa.bool_(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)
_RESPONSES_PER_BATCH = 100

Transport = Callable[[str, float], tuple[int, bytes]]


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """Send a GET and return the status and body. Raises ``TimeoutError`` or another ``OSError`` on no response."""
    request = urllib.request.Request(url, headers={"User-Agent": "tillhouse"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read()
    except urllib.error.URLError as exc:
        raise exc.reason if isinstance(exc.reason, TimeoutError) else exc


def fetch(
    requests_df: DataFrame,
    transport: Transport = http_get,
    max_connections: int = 8,
    timeout: float = TIMEOUT_SECONDS,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Request each row's ``url`` once and add ``reached``, ``http_status``, ``body`` and ``error``.

    Failures are returned as rows rather than raised. A timeout counts as reached but has no status.
    At most ``max_connections`` requests run concurrently. With ``stop_on_failure``, each partition stops
    after its first failure, which reduces load on the service when one failure invalidates the batch.
    Skipped requests have a null ``reached`` and an ``error`` of ``not_sent``.

    Every action on the result resends the requests, so materialize it before use.
    """

    def send_request(url: str) -> dict:
        try:
            status, body = transport(url, timeout)
        except TimeoutError:
            return {"reached": True, "error": f"no answer in {timeout} seconds"}
        except (OSError, http.client.HTTPException, ValueError) as exc:
            return {"reached": False, "error": str(exc)}
        return {
            "reached": True,
            "http_status": status,
            "body": body.decode(errors="replace"),
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stopped = False
        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                responses = []
                for url in chunk["url"].to_pylist():
                    responses.append(
                        {"error": NOT_SENT} if stopped else send_request(url)
                    )
                    stopped = (
                        stop_on_failure and responses[-1].get("http_status") != 200
                    )
                response_batch = pa.RecordBatch.from_pylist(responses, _RESPONSE_SCHEMA)
                yield pa.record_batch(
                    chunk.columns + response_batch.columns,
                    chunk.schema.names + _RESPONSE_SCHEMA.names,
                )

    schema = StructType([*requests_df.schema, *from_arrow_schema(_RESPONSE_SCHEMA)])
    return requests_df.repartition(max_connections, *requests_df.columns).mapInArrow(
        fetch_partition, schema
    )
