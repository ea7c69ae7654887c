"""Classifiers by held-out accuracy, layouts by their laws, pages and URLs by written-out cases."""

import itertools
import tracemalloc

import numpy as np
import pytest

from starmart.llm import jobs, toxicity
from starmart.llm.languages import detect_languages, fit_languages
from starmart.llm.packing import bucket_lengths, packed_batches
from starmart.llm.phrases import likeness, with_fingerprint
from starmart.llm.sharding import balanced_shards
from starmart.llm.text import byte_runs
from starmart.llm.toxicity import expression_counts, fit_toxicity, likelihood_ratios, toxicity_scores
from starmart.llm.url_rules import Rule, judge_urls
from starmart.llm.web_pages import main_texts, text_blocks


def test_languages_of_held_out_documents(spark, data_dir):
    found = jobs.document_languages(spark, f"{data_dir}/sf0.01")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out").join(truth, "doc_id").where("lang IS NOT NULL")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()


def test_language_mixtures_and_odd_texts(documents):
    train = documents(["the house and the garden " * 40, "das Haus und der Garten " * 40]).withColumn("lang", jobs.F.expr("IF(doc_id = 0, 'en', 'de')"))
    model = fit_languages(train)
    texts = ["the house and the garden " * 12 + "das Haus und der Garten " * 6, None, "", "12 !?", "und der"]
    rows = detect_languages(documents(texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["en", "und", "und", "und", "de"]
    assert rows[0].languages["de"] == pytest.approx(1 / 3, abs=0.1)
    assert {r.lang_pred for r in detect_languages(documents(texts), fit_languages(train.limit(0))).collect()} == {"und"}


def test_toxicity_of_unseen_documents(documents):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "su", "ren", "ta"], 3))
    # "grobnik" stands for an insult; it is made up for the test.
    text = lambda bad: " ".join([word() for _ in range(40)] + ["grobnik" + word()[:2] for _ in range(4 * bad)])
    labels = [i % 2 for i in range(400)]
    train = documents([text(b) for b in labels]).withColumn("label", jobs.F.col("doc_id") % 2)
    model = fit_toxicity(train)
    scores = [r.score for r in toxicity_scores(documents([text(b) for b in labels] + [None, "", "a"]), model).orderBy("doc_id").collect()]
    assert min(s for s, b in zip(scores, labels) if b) > max(s for s, b in zip(scores, labels) if not b)
    assert scores[-3] == scores[-2] == scores[-1] and 0 <= scores[-1] <= 1
    assert toxicity_scores(documents(["a"]), fit_toxicity(train.limit(0))).first().score == 0.5


def test_kneser_ney_counts_by_hand(documents):
    """The first text is toxic, the second ordinary, the third has no label."""
    texts = documents(["scum bag scum b", "a bag scum b", "my scum b"]).withColumn("label", jobs.F.expr("CASE doc_id WHEN 0 THEN 1 WHEN 1 THEN 0 END"))
    counts = expression_counts(texts.select("text", "label"))
    name = lambda code: code.to_bytes(toxicity.GRAM, "big").decode()
    rows = {name(r.expression): (r.toxic, r.ordinary, r.places) for r in counts.collect()}
    assert rows["scum b"] == (2, 1, 2)  # behind nothing and behind a blank
    assert rows["bag sc"] == (1, 1, 1) and rows["my scu"] == (0, 0, 1)
    places = sum(r[2] for r in rows.values())
    (a, b), (m, n) = [(sum(r[i] for r in rows.values()), sum(r[i] > 0 for r in rows.values())) for i in (0, 1)]
    assert (a, m) == (10, 7)
    d, share = toxicity.DISCOUNT, toxicity.TOXIC_SHARE
    toxic, ordinary = (2 - d) / a + d * b / a * 2 / places, (1 - d) / m + d * n / m * 2 / places
    ratios, unknown = likelihood_ratios(counts)
    ratios = {name(r.expression): r.ratio for r in ratios.collect()}
    assert ratios["scum b"] == pytest.approx(np.log(1 - share + share * toxic / ordinary))
    assert ratios["my scu"] == pytest.approx(unknown) == pytest.approx(np.log(1 - share + share * (b / a) / (n / m)))


def test_a_model_of_many_parts_gives_the_same_scores(documents, odd_texts, monkeypatch):
    train = documents(odd_texts[:40] * 3).withColumn("label", jobs.F.col("doc_id") % 2)
    whole = toxicity_scores(documents(odd_texts), fit_toxicity(train)).orderBy("doc_id").collect()
    monkeypatch.setattr(toxicity, "PART", 2000)
    model = fit_toxicity(train)
    assert len(model.parts) > 1
    parts = toxicity_scores(documents(odd_texts), model).orderBy("doc_id").collect()
    assert [r.score for r in parts] == pytest.approx([r.score for r in whole])


def test_runs_of_bytes_take_little_memory_besides_their_own():
    data, offsets = np.full(1 << 20, 97, np.uint8), np.arange(0, (1 << 20) + 1, 1 << 10)
    tracemalloc.start()
    byte_runs(data, offsets, toxicity.GRAM)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * len(data)


def test_scored_documents_keep_their_text_in_its_place(documents, odd_texts):
    train = documents(odd_texts[:40]).withColumn("label", jobs.F.col("doc_id") % 2)
    given = documents(odd_texts).select("text", "doc_id").withColumn("more", jobs.F.col("doc_id") + 1)
    scored = toxicity_scores(given, fit_toxicity(train), keep_text=True)
    assert scored.columns == ["text", "doc_id", "more", "score"]
    assert sorted(scored.select("doc_id", "text", "more").collect(), key=lambda r: r[0]) == [(i, t, i + 1) for i, t in enumerate(odd_texts)]
    # Texts are most of what is handed to the tasks, so they go there once.
    columns = scored._jdf.queryExecution().optimizedPlan().children().head().output().mkString(",")
    assert "_text" in columns and ",text#" not in columns


def test_toxicity_of_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = jobs.document_toxicity(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id").toPandas()
    caught = rows.predicted[rows.toxic == 1]
    assert caught.mean() > 0.5 and rows.predicted[rows.toxic == 0].mean() < 0.01
    toxic, ordinary = (rows.score[rows.toxic == y].to_numpy() for y in (1, 0))
    assert (toxic[:, None] > ordinary).mean() > 0.88  # the area under the ROC curve


def test_bucket_lengths_pad_least():
    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths = np.sort(rng.choice(60, 8, replace=False))
        counts = rng.integers(1, 20, 8)
        padding = lambda bounds: sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts))
        best = min(padding((*c, lengths[-1])) for c in itertools.combinations(lengths[:-1], 2))
        assert padding(bucket_lengths(lengths, counts, 3)) == best


def test_batches_hold_every_document_within_the_budget(documents, odd_texts):
    rows = packed_batches(documents(odd_texts), buckets=4, batch_tokens=500).toPandas()
    assert sorted(rows.doc_id) == list(range(len(odd_texts)))
    assert rows.set_index("doc_id").text.to_dict()[0] == odd_texts[0]
    assert (rows.n_tokens <= rows.bucket_tokens).all() and rows.bucket_tokens.nunique() <= 4
    for _, batch in rows.groupby("batch"):
        assert sorted(batch.slot) == list(range(len(batch))) and batch.bucket_tokens.nunique() == 1
        assert len(batch) == 1 or batch.bucket_tokens.sum() <= 500
    assert packed_batches(documents([]).limit(0)).count() == 0


def test_batches_hold_every_document_when_partitions_change(spark, documents, odd_texts, tmp_path):
    documents(odd_texts).repartition(8).write.parquet(f"{tmp_path}/documents")
    partitions = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(partitions, 1)
        packed = packed_batches(spark.read.parquet(f"{tmp_path}/documents"))
        spark.conf.set(partitions, 8)
        rows = packed.collect()
    finally:
        spark.conf.unset(partitions)
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(odd_texts)) and len(rows) == len(odd_texts)
    assert all(r.n_tokens == len((r.text or "").split()) for r in rows)


def test_shards_are_equal_and_numbered(documents):
    texts = ["word " * (1 + i % 50) + str(i) for i in range(2000)] + ["copy " * 9] * 1000 + [None, ""]
    rows = balanced_shards(documents(texts), shards=8).toPandas()
    size = rows.groupby("shard")["size"].sum()
    assert len(rows) == len(texts) and len(size) == 8 and size.max() <= 1.01 * size.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    assert balanced_shards(documents([]).limit(0)).count() == 0


def test_many_empty_texts_are_spread_over_all_shards(documents):
    texts = ["word " * (20 + i % 50) + str(i) for i in range(8000)] + [""] * 4000
    shards = balanced_shards(documents(texts), shards=8).groupBy("shard").agg({"size": "sum", "slot": "count"}).toPandas()
    assert shards["count(slot)"].max() <= 1.1 * shards["count(slot)"].min()
    assert shards["sum(size)"].max() <= 1.01 * shards["sum(size)"].min()


def test_fingerprints_follow_common_passages(documents, odd_texts):
    long = " ".join(odd_texts[:20])
    texts = [long, long, long[:len(long) // 2] + " ".join(odd_texts[20:30]), "", None, "été"]
    rows = [r.mark for r in with_fingerprint(documents(texts), "text", "mark").orderBy("doc_id").collect()]
    assert rows[0] == rows[1] and rows[3] == rows[4] and len(set(rows)) == 4
    pairs = with_fingerprint(documents(texts), "text", "mark").withColumn("other", jobs.F.lit(rows[0]))
    near = [r.near for r in pairs.select("doc_id", likeness("mark", "other").alias("near")).orderBy("doc_id").collect()]
    assert near[1] == 1 and 0.2 < near[2] < 0.95 and near[3] < 0.1


def test_url_rules(spark):
    urls = {"http://a.org/x": ("a.org", "/x", "org/", "allow"), "HTTPS://Example.ORG/es/1?q": ("example.org", "/es/1", "example.org/es/", "block"),
            "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"), "http://x.com/org/": ("x.com", "/org/", None, "block"),
            "http://a.org": ("a.org", "", None, "block"), "no url": ("", "", None, "block"), None: ("", "", None, "block"),
            "http://x.com/é?": ("x.com", "/é", None, "block")}
    rules = [Rule("allow", "org/"), Rule("block", "example.org/es/"), *(Rule("block", f"site{i}.net/some/longer/path") for i in range(9))]
    pages = spark.createDataFrame([(u, "given") for u in urls], "url string, verdict string")
    rows = judge_urls(pages, rules, otherwise="block").collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls
    assert judge_urls(pages.limit(0), rules).count() == 0


PAGE = """<html><head><title>T</title></head><body><div class="top menu">Home</div><div id=content><h1>Title {0} &amp; more</h1>
<p>First<br>line {0} <b>bold</b><p>Second {0}<div>Read more</div><section class="comments"><p>No</p></section></div>
<aside>side</aside><form>q<input></form><script>1<2</script><footer>&copy;</body></html>"""


def test_pages_without_an_article_use_the_template(spark):
    pages = [(i, f"http://h.org/{i}", PAGE.format(i)) for i in range(6)]
    pages += [(6, None, None), (7, "x", ""), (8, "http://h.org/8", "<nav>n</nav><article>a <p>b&nbsp; c<!-- d --><div class=ad>e</div></article>f")]
    rows = main_texts(spark.createDataFrame(pages, "page_id int, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in rows] == [f"Title {i} & more\n\nFirst line {i} bold\n\nSecond {i}" for i in range(6)] + ["", "", "a\n\nb c"]


def test_the_template_decides_where_pages_have_an_article_too(spark):
    page = "<html><body><article><div id=promo><p>More like this</div><div id=story><p>First {0}<p>Second {0}</div><p>All rights</article></body></html>"
    pages = [(i, f"http://many.org/{i}", page.format(i)) for i in range(6)] + [(6, "http://few.org/6", page.format(6))]
    rows = main_texts(spark.createDataFrame(pages, "page_id int, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in rows[:6]] == [f"First {i}\n\nSecond {i}" for i in range(6)]
    assert rows[6].text == "First 6\n\nSecond 6\n\nAll rights"  # one page shows no template


def test_repeated_pages_keep_their_text(spark):
    copy = "<html><head><!-- {0} --></head><body><div id=story><h1>Title</h1><p>First<p>Second</div></body></html>"
    pages = [(i, f"http://copies.org/{i}", copy.format(i)) for i in range(6)]
    # Copies on most pages of a host that has other pages too.
    pages += [(6 + i, f"http://most.org/{i}", copy.format(0)) for i in range(9)]
    pages += [(15 + i, f"http://most.org/other/{i}", PAGE.format(i)) for i in range(5)]
    rows = main_texts(spark.createDataFrame(pages, "page_id int, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in rows[:15]] == ["Title\n\nFirst\n\nSecond"] * 15
    assert [r.text for r in rows[15:]] == [f"Title {i} & more\n\nFirst line {i} bold\n\nSecond {i}" for i in range(5)]


def test_broken_markup():
    assert text_blocks("</p>a<div b<p>c")[0] and text_blocks("<" * 5000) and text_blocks("<a href='" * 2000)
    assert [t for _, t in text_blocks("<p>1 < 2 &lt; 3<li>x<script>never closed")[0]] == ["1 < 2 < 3", "x"]


def test_pipeline_keeps_the_columns_of_documents(spark, data_dir):
    import corpus_pipeline
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names
        assert kept.join(docs, "doc_id", "left_anti").count() == 0 and kept.count() > 0.5 * docs.count()
    assert corpus_pipeline.run(spark, folder).count() > 0
