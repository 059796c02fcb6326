from quarry.operators import answering as ans
from quarry.operators.generation import classify_with_model, converse, generate_answers, live_model, recorded_model


def test_generation_retries_only_invalid_rows(spark):
    def scripted_model():
        """A made-up stand-in for a language model: deterministic replies keyed by
        the prompt and by how many times it has been corrected."""
        def reply(messages):
            prompt = messages[0]["content"]
            tries = sum(1 for m in messages if m["role"] == "assistant")
            if prompt == "always bad":
                return "not json at all"
            if prompt == "fixed on retry" and tries == 0:
                return '```json\n{"answer": "x"}\n```'
            return '{"answer": "ok: %s", "sources": ["doc_1"], "confidence": 0.5}' % prompt
        return reply

    prompts = spark.createDataFrame([(1, "fine"), (2, "fixed on retry"), (3, "always bad")],
                                    "request_id bigint, prompt string")
    replies = generate_answers(prompts, live_model(scripted_model))
    attempts = {(r.request_id, r.attempt) for r in replies.collect()}
    assert attempts == {(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3)}
    final = {r.request_id: r for r in ans.first_valid_answer(prompts, replies).collect()}
    assert final[1].valid_attempt == 1 and final[2].valid_attempt == 2
    assert final[2].answer == "ok: fixed on retry"
    assert final[3].answer == ans.ERROR_ANSWER and final[3].confidence == 0.0


def test_model_intent_from_live_calls(spark):
    def make():
        return lambda messages: "POLICY_QUESTION" if "refund" in messages[-1]["content"] else "general_question"
    qs = spark.createDataFrame([(1, "refund please"), (2, "hello")], "request_id bigint, query string")
    replies = classify_with_model(qs, live_model(make), "Classify the question.")
    got = {r.request_id: r.intent for r in ans.model_intent(qs.select("request_id"), replies).collect()}
    assert got == {1: ans.POLICY, 2: ans.GENERAL}


def test_recorded_replies_stand_in_for_a_model(spark):
    good = '{"answer": "yes", "sources": [], "confidence": 1}'
    replies = spark.createDataFrame([(1, "answer", 1, "no"), (1, "answer", 2, good), (1, "answer", 3, good), (2, "intent", 1, good)],
                                    "request_id bigint, stage string, attempt int, reply string")
    prompts = spark.createDataFrame([(1, "a"), (2, "b")], "request_id bigint, prompt string")
    calls = converse(prompts, recorded_model(replies), correction="again").where("last").collect()
    got = {r.request_id: (r.attempt, r.valid, [m.content for m in r.messages]) for r in calls}
    assert got == {1: (2, True, ["a", "no", "again"]), 2: (3, False, ["b", "", "again", "", "again"])}
