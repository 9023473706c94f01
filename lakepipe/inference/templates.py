"""Model requests in bodies that callers write themselves, with ``<prompt>`` where the text goes."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import lakepipe
from lakepipe.inference.calls import CallPolicy, with_retries
from lakepipe.operators.prompts import distinct_requests
from lakepipe.session import ship_package

PLACEHOLDER = "<prompt>"
_JSON_STRING = re.compile(r'"(?:[^"\\]|\\.)*"')


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def filled_template(template: str, prompt: Column) -> Column | None:
    """``template`` with ``prompt`` at every placeholder, or None if it is not valid JSON.

    The template is judged before any text goes in, and the text goes in as the inside of a JSON
    string, so no prompt can break a template or mend one.  All else stays as written.
    """
    try:
        json.loads(template, parse_constant=_refuse)
    except ValueError:
        return None

    def plain(string: re.Match) -> str:
        # A placeholder may be spelled with escapes.
        value = json.loads(string[0])
        return json.dumps(value) if PLACEHOLDER in value else string[0]

    # {"t":"..."} without its first six and last two characters.
    quoted = F.to_json(F.struct(prompt.alias("t")))
    inside = F.substring(quoted, F.lit(7), F.length(quoted) - 8)
    first, *others = _JSON_STRING.sub(plain, template).split(PLACEHOLDER)
    return F.concat(F.lit(first), *[part for other in others for part in (inside, F.lit(other))])


def _send(make_sender: Callable[[], Callable[[str], str]], policy: CallPolicy):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send, problem = None, None
        try:
            send = make_sender()
        except Exception as error:  # told in every row
            problem = f"service unavailable: {type(error).__name__}: {error}"
        with ThreadPoolExecutor(max_workers=policy.concurrency) as pool:
            for batch in batches:
                results = list(pool.map(lambda payload: with_retries(lambda: send(payload), policy) if send
                                        else (None, problem), batch["payload"]))
                batch["response"], batch["error"] = zip(*results) if results else ((), ())
                yield batch
    return run


def templated_calls(requests: DataFrame, templates: dict[str, str], make_sender: Callable[[], Callable[[str], str]],
                    policy: CallPolicy = CallPolicy()) -> DataFrame:
    """``request_id, template, status, payload, response, error`` for every request and template.

    ``status`` is ``missing_input`` for a request without text (white space is text), else ``invalid_json`` for a
    template that is not JSON, else ``sent``.  Only those are sent, by the function that ``make_sender`` gives
    each task; exactly one of ``response`` and ``error`` is then filled.
    """
    ship_package(requests.sparkSession, lakepipe)
    text = F.col("user_text")
    filled = {name: filled_template(template, text) for name, template in templates.items()}
    bodies = F.array(*[F.struct(F.lit(name).alias("template"), F.lit(body is not None).alias("valid"),
                                (F.lit(None).cast("string") if body is None else body).alias("payload"))
                       for name, body in filled.items()])
    present = F.coalesce(text != "", F.lit(False))
    status = F.when(~F.col("present"), "missing_input").when(~F.col("valid"), "invalid_json").otherwise("sent")
    rows = (distinct_requests(requests).select("request_id", present.alias("present"), F.inline(bodies))
            .select("request_id", "template", status.alias("status"), "payload"))
    result = "request_id bigint, template string, status string, payload string, response string, error string"
    sent = (rows.where("status = 'sent'").repartition(policy.partitions).mapInPandas(_send(make_sender, policy), result))
    none = F.lit(None).cast("string")
    return sent.unionByName(rows.where("status <> 'sent'").select(
        "request_id", "template", "status", none.alias("payload"), none.alias("response"), none.alias("error")))
