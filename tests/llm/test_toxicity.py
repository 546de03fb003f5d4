import os

from pyspark.sql import functions as F

from lullwatch.llm import toxicity


def test_context_changes_the_weight():
    scorer = toxicity.Scorer({"idio": 2.0})
    plain = scorer.weigh("such an idiot here")
    assert plain == 2.0 and scorer.weigh("two idiots. Another IDIOT!") == 4.0
    assert scorer.weigh("you are an idiot") > plain > scorer.weigh("certainly not an idiot")
    assert scorer.weigh("somebody wrote that an idiot came") < plain
    assert scorer.weigh("they will hurt you") > 0 == scorer.weigh("this can hurt. You know")
    assert scorer.weigh("") == scorer.weigh("nothing wrong") == 0


def test_clauses_in_four_languages():
    # Insults made up for the test, each aimed at somebody, aimed at nobody, denied, and reported.
    scorer = toxicity.Scorer({"idio": 2.0})
    for aimed, nobody, denied, reported in [
            ("you are an idiot", "that was an idiot", "you are no idiot", "he said you are an idiot"),
            ("what an idiot you are", "what an idiot", "you are not a complete idiot", "she wrote that you are an idiot"),
            ("du bist ein Idiot", "das war ein Idiot", "du bist kein Idiot", "die Frau sagte, du bist ein Idiot"),
            ("tu es un idiot", "voilà le prix du pain de l'idiot", "tu n'es pas un idiot", "le voisin disait que tu es un idiot"),
            ("eres un idiota", "es un libro de la idiota", "no eres un idiota", "el vecino dijo que eres un idiota")]:
        assert scorer.weigh(aimed) == 10 and scorer.weigh(nobody) == 2, aimed
        assert scorer.weigh(denied) <= 5 and scorer.weigh(reported) == 5, denied


def test_harmless_words_and_elisions(spark):
    # Invented texts with insults, made up for the test.
    rows = [(1, f"a pathetic idiot number {i}") for i in range(8)] + [(0, f"a friendly text number {i}") for i in range(40)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "toxic int, text string"))
    assert set(lexicon) == {"pathetic", "idiot"}
    scorer = toxicity.Scorer(lexicon)
    assert scorer.weigh("pathology of a path") == 0 < scorer.weigh("voilà l'idiot")
    assert scorer.weigh("you idiot") > 3 * scorer.weigh("an idiot") == 3 * scorer.weigh("an idiot, idiot")


def test_held_out_accuracy(spark, data_dir, odd_docs):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = toxicity.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id")
    right = found.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).collect()
    assert all(share > 0.9 for _, share in right)
    scored = toxicity.score_toxicity(odd_docs, labels.limit(0))
    assert {r["score"] for r in scored.collect()} == {0.5}
