import random

from roadrisk.llm import contamination

RNG = random.Random(8)
WORDS = [f"word{k}" for k in range(3000)]


def text(words):
    return " ".join(RNG.choices(WORDS, k=words))


def test_short_items_are_found_in_long_documents(spark, documents):
    items = [text(n) for n in (5, 6, 12, 30, 31, 60, 150)] + ["too short", None, ""]
    docs, expected = [None, "", "a b c"], set()
    for k, item in enumerate(items[:7]):
        for before in (0, 3, 500, 4000):
            expected.add((len(docs), k))
            docs.append(f"{text(before)} {item.upper()}\n{text(RNG.randrange(900))}")
        half = item.split(" ")[:len(item.split(" ")) // 2]
        docs.append(text(300) + " " + " ".join(half) + " " + text(300))
    docs += [text(500) for _ in range(30)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = contamination.contaminated(documents(docs).selectExpr("*", "1 as item", "2 as id"), table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected
    assert all(r.containment == 1 for r in got)


def test_nothing_to_search(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, text(20))], "item_id long, text string")
    assert not contamination.contaminated(documents([text(50)]), none).collect()
    assert not contamination.contaminated(documents([]), some).collect()
