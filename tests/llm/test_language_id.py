import random
import time

from wagelake.llm.language_id import identify, identify_documents, identify_pages, train, visible_text

# Made-up words that stand for two languages.
WORDS = {"en": "the and with over house river stone under light".split(), "de": "der und über schön straße nicht größe haus wald".split()}


def sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def table(spark, rng, n):
    rows = [(i, sentence(rng, lang, rng.randrange(8, 60)), lang, "s1") for i in range(n) for lang in [rng.choice(["en", "de"])]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_held_out_documents_and_odd_rows(spark):
    rng = random.Random(1)
    model = train(table(spark, rng, 200), sample_docs=100)
    assert model.languages == ["de", "en", "und"]
    held = table(spark, rng, 200)
    found = {r.id: r.language for r in identify_documents(held, model).collect()}
    assert found == {r.doc_id: r.lang for r in held.collect()}
    odd = spark.createDataFrame([(1, None, None, None), (None, "der schöne wald und das haus", None, "s"), (3, "", None, "s"), (4, "0x9f!%$&/ 7781 @@ ^^ ~~ 5512" * 9, None, "q"),
                                 (5, "the house and the river" * 9000, None, "s")], "doc_id long, text string, p string, source string")
    rows = {r.id: r for r in identify_documents(odd, model).collect()}
    assert rows[4].language == "und" and rows[5].language == "en" and rows[None].language == "de" and rows[3].text_language == "und"
    assert identify_documents(odd.limit(0), model).count() == 0
    assert train(held.limit(0)).languages == ["und"]


def test_other_evidence_decides_short_texts(spark):
    rng = random.Random(2)
    model = train(table(spark, rng, 200))
    rows = [(i, sentence(rng, "de", 30), "a.example.com", None) for i in range(30)] + [(100, "", "a.example.com", None), (101, "", "b.example.org", "en-GB"),
            (102, "", "x.test.de", None), (103, "", "b.example.com", None), (104, sentence(rng, "en", 30), "a.example.com", "de")]
    found = {r.id: r.language for r in identify(spark.createDataFrame(rows, "id long, text string, host string, declared string"), model).collect()}
    assert [found[i] for i in (100, 101, 102, 103, 104)] == ["de", "en", "de", "de", "en"]
    pages = spark.createDataFrame([(1, "https://www.x.de/a?b", f'<html lang="de"><script>the the and</script><p>{sentence(rng, "de", 20)}</p>'), (2, None, None)],
                                  "page_id long, url string, html string")
    assert {r.id: r.language for r in identify_pages(pages, model).collect()}[1] == "de"


def test_rare_languages_are_learnt(spark):
    rng = random.Random(3)
    rare = "talo metsä järvi kivi silta yö".split()  # stands for a third language
    texts = [" ".join(rng.choice(rare) for _ in range(40)) for _ in range(4)]
    docs = table(spark, rng, 2000).union(spark.createDataFrame([(5000 + i, t, "fi", "s2") for i, t in enumerate(texts[:2])], "a long, b string, c string, d string"))
    model = train(docs, sample_docs=20)
    assert model.languages == ["de", "en", "fi", "und"]
    held = spark.createDataFrame([(i, t, "s3") for i, t in enumerate(texts[2:])], "doc_id long, text string, source string")
    assert {r.language for r in identify_documents(held, model).collect()} == {"fi"}


def test_markup_is_read_in_one_pass():
    page = "a<b c='1'>d</b><!-- <p>no</p> -->e<SCRIPT x>f < g</script >h<style>i</style>&amp;j&#38;k & l;<style>m<n>o <!-- p <q"
    assert visible_text(page).split() == "a d e h j k & l; m o <!-- p <q".split()
    start = time.time()
    for unit in ("<", "<!--", "<script>", "<html ", "&", "&a", "</script", "<!-->", "<style"):
        visible_text(unit * (1_000_000 // len(unit)))
        visible_text(unit * (1_000_000 // len(unit)) + ">")
    assert time.time() - start < 18


def test_address_suffix_is_learnt_from_other_pages(spark):
    rng = random.Random(4)
    model = train(table(spark, rng, 200))
    rows = [(i, sentence(rng, lang, 30), f"h{i}.{suffix}") for i in range(60) for lang, suffix in [("de", "qa") if i % 2 else ("en", "qb")]]
    rows += [(100, "", "new.qa"), (101, "", "new.qb")]
    found = {r.id: r.language for r in identify(spark.createDataFrame([(*r, None) for r in rows], "id long, text string, host string, declared string"), model).collect()}
    assert (found[100], found[101]) == ("de", "en")
