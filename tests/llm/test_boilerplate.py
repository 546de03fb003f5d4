from collections import defaultdict

from lullwatch.llm import boilerplate


def test_drops_lines_common_on_their_site(spark, odd_docs):
    # Invented pages: a footer on every page of site a, on few of site b, and blank lines, also with Windows line ends.
    rows = [(i, f"page {i}\n\nfooter\nfooter" + ("\nrare" if i % 50 == 0 else "") + "\r\n\r\n \t", "a") for i in range(100)]
    rows += [(i, f"page {i}" + ("\nfooter" if i % 60 == 0 else ""), "b") for i in range(100, 400)]
    rows += [(i, "\n".join(["x", str(i)]), None) for i in range(400, 410)] + [(500, None, "a"), (501, "", "a")]
    pages, total = defaultdict(set), defaultdict(int)
    for i, text, site in rows:
        total[site] += 1
        for line in (text or "").split("\n"):
            pages[site, line].add(i)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for keep_first in (False, True):
        found = {r["doc_id"]: r["text"] for r in boilerplate.drop_boilerplate(docs, keep_first=keep_first).collect()}
        for i, text, site in rows:
            common = lambda line: line.strip() and len(pages[site, line]) >= 5 and len(pages[site, line]) > 0.05 * total[site]
            kept = None if text is None else "\n".join(
                line for line in text.split("\n") if not common(line) or keep_first and min(pages[site, line]) == i)
            assert found[i] == kept
    assert boilerplate.drop_boilerplate(odd_docs).count() == odd_docs.count()
    assert boilerplate.drop_boilerplate(docs.limit(0)).count() == 0
