"""Main text of small web pages made up for the test."""

from shufflelens.llm.page_text import blocks_of, extract_text


def test_blocks():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/a">Menu</a></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
    <article><header><h1>Head &amp; line</h1></header><p><b>One<br>two<i>three</i>  &lt;b&gt;<p title="a>b">Four&nbsp;five</p>
    <aside>Side</aside><section id="comments"><p>Nice!</p></section><p>Last</article><form>Mail</form><footer>&copy; x</footer>"""
    kept = [b.text for b in blocks_of(page) if b.article and not b.marked]
    assert kept == ["Head & line", "One twothree <b>", "Four five", "Last"]
    assert {b.text for b in blocks_of(page) if b.marked} == {"T", "Menu", "Buy", "Side", "Nice!", "Mail", "© x"}


def test_repeated_runs_of_a_host_go(spark):
    def page(n, host, extra=""):
        own = " ".join(f"w{n}x{i}" for i in range(30))
        return f"https://{host}/p{n}", f"<div>Our little site about old stone bridges</div><div>{own}</div>{extra}"

    rows = [(i, *page(i, "a.example")) for i in range(6)] + [(10, *page(10, "b.example")), (11, "https://c.example", None), (12, None, "")]
    rows += [(13, "https://d.example/1", "<p>same page text that is copied twice in full</p>")] * 2
    rows += [(14, "https://a.example/x", "<article><p>Our little site about old stone bridges</p></article>")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_text(docs).collect()}
    for i in range(6):
        assert got[i] == " ".join(f"w{i}x{k}" for k in range(30))
    assert got[10].startswith("Our little site") and got[10].count("\n") == 1
    assert got[11] == got[12] == "" and got[13].startswith("same page") and got[14].startswith("Our little")
    assert extract_text(docs.limit(0)).collect() == []
