"""Asking a language model from Spark, with validation and retries.

A model is a function from a table of calls (request_id, stage, attempt, messages) to
the same rows with ``reply``.  :func:`live_model` makes one from a Python function;
:func:`recorded_model` answers from a table of earlier replies.

Answers are generated in rounds.  Round 1 sends every prompt; each reply is checked
against the response schema in the JVM; only the rows still invalid go to the next
round, with the failed reply and a correction appended to their messages.  Each round
is checkpointed, so a lost executor never repeats finished rounds.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.answering import validate_replies
from quarry.session import ensure_checkpoint_dir

#: A model: calls in, the same rows with ``reply`` out.
Model = Callable[[DataFrame], DataFrame]

CORRECTION = ("That reply can't be read. Send the JSON object alone: a text under \"answer\", a list of document ids "
              "under \"sources\" and a number between 0 and 1 under \"confidence\".")

INTENT_INSTRUCTION = ("Sort the customer's question. Reply policy_question if it is about deliveries, returns, refunds, "
                      "membership, order tracking, cancelling, gift cards or support hours, else general_question.")

CALLS = ["request_id", "stage", "attempt", "messages"]


def live_model(make_model: Callable[[], Callable[[list], str]]) -> Model:
    """A model behind a Python function.

    ``make_model()`` is called once per Python worker and returns a function from a
    list of chat messages (dicts with 'role' and 'content') to the reply text.  It must
    be safe to call twice with the same messages (Spark may rerun a task), for example
    a model served at temperature 0.
    """
    def run(batches):
        model = make_model()
        for pdf in batches:
            replies = []
            for messages in pdf["messages"]:
                out = model([{"role": m["role"], "content": m["content"]} for m in messages])
                replies.append("" if out is None else str(out))
            yield pdf.assign(reply=replies)

    def ask(calls: DataFrame) -> DataFrame:
        calls = calls.select(*CALLS)
        return calls.mapInPandas(run, T.StructType([*calls.schema.fields, T.StructField("reply", T.StringType())]))

    return ask


def recorded_model(replies: DataFrame) -> Model:
    """A model that repeats recorded replies (request_id, stage, attempt, reply); empty where none was recorded."""
    keys = ["request_id", "stage", "attempt"]
    known = replies.select(*keys, "reply").dropDuplicates(keys)

    def ask(calls: DataFrame) -> DataFrame:
        return calls.select(*CALLS).join(known, keys, "left").select(*CALLS, F.coalesce("reply", F.lit("")).alias("reply"))

    return ask


def _message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def converse(prompts: DataFrame, ask: Model, max_attempts: int = 3, correction: str = CORRECTION) -> DataFrame:
    """Every answer call for (request_id, prompt) rows, up to ``max_attempts`` per
    request and none after a valid reply: the call, its reply, ``valid`` and the reply's
    fields, and ``last``, true for a request's last call."""
    ensure_checkpoint_dir(prompts.sparkSession)
    pending = prompts.select(F.col("request_id").cast("long"), F.array(_message("user", F.col("prompt"))).alias("messages"))
    rounds = []
    for attempt in range(1, max_attempts + 1):
        calls = pending.select("request_id", F.lit("answer").alias("stage"), F.lit(attempt).alias("attempt"), "messages")
        judged = validate_replies(ask(calls)).withColumn("last", F.col("valid") | (F.col("attempt") == max_attempts))
        judged = judged.checkpoint(eager=True)
        rounds.append(judged)
        pending = judged.where(~F.col("last")).select("request_id", F.concat("messages", F.array(
            _message("assistant", F.col("reply")), _message("user", F.lit(correction)))).alias("messages"))
        if pending.isEmpty():
            break
    return functools.reduce(DataFrame.unionByName, rounds)


def generate_answers(prompts: DataFrame, ask: Model, max_attempts: int = 3, correction: str = CORRECTION) -> DataFrame:
    """The replies of :func:`converse`, in the form of a recorded reply table."""
    return converse(prompts, ask, max_attempts, correction).select("request_id", "stage", "attempt", "reply")


def classify_with_model(questions: DataFrame, ask: Model, instruction: str = INTENT_INSTRUCTION) -> DataFrame:
    """(request_id, stage 'intent', attempt 1, reply) from one model call per
    question; :func:`quarry.operators.answering.model_intent` reads it."""
    messages = F.array(_message("system", F.lit(instruction)), _message("user", F.coalesce("query", F.lit(""))))
    calls = questions.select(F.col("request_id").cast("long"), F.lit("intent").alias("stage"), F.lit(1).alias("attempt"), messages.alias("messages"))
    return ask(calls).select("request_id", "stage", "attempt", "reply")
