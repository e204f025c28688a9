import random
from collections import Counter

from pyspark.sql import functions as F

from salesmart.llm import html_wrapper, substring_dedup, topk_search


def test_repeated_passages_against_brute_force(docs):
    pick = random.Random(5)
    shared = [f"s{i}" for i in range(60)]
    rows = []
    for i in range(60):
        words = [pick.choice("abcdefghij") + str(pick.randrange(9)) for _ in range(pick.randint(0, 80))]
        start = pick.randrange(40)
        at = pick.randint(0, len(words))
        rows.append((i, " ".join(words[:at] + shared[start : start + pick.randint(5, 40)] + words[at:])))
    rows += [(60, None), (61, ""), (62, "the " * 100), (63, rows[0][1]), (63, rows[0][1])]
    for window in (12, 35):
        seen = Counter(tuple(w[i : i + window]) for _, t in rows for w in [(t or "").split()] for i in range(len(w) - window + 1))
        want = []
        for doc_id, text in rows:
            words = (text or "").split()
            gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for j in range(i, i + window)}
            want.append((doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
        found = substring_dedup.remove_repeated_passages(docs(rows), window=window).select("doc_id", "n_words", "n_removed", "kept").collect()
        assert sorted(map(tuple, found)) == sorted(want)


def test_top_k_against_brute_force(spark):
    pick = random.Random(6)
    rows = [(i, [pick.randint(-9, 9) for _ in range(5)]) for i in range(300)] + [(7, [1] * 5), (7, [1] * 5), (None, [1] * 5), (400, None), (401, [None] * 5)]
    found = topk_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<long>"), F.col("vec_id") % 50 == 0, 10).collect()
    known = [(i, v) for i, v in rows if i is not None and v and v[0] is not None]
    want = []
    for place, (q, v) in enumerate(known):
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for j, (i, w) in enumerate(known) if j != place)
            want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:10])]
    assert sorted(map(tuple, found)) == sorted(want)


def test_vectors_are_scaled_and_bad_ones_left_out(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    rows = [(0, [0.5, -0.25]), (1, [1.0, 0.0]), (2, [-0.0001, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, None), (6, [None, 1.0]), (100, [0.5])]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/some/embeddings.parquet")
    found = topk_search.nearest_embeddings(spark, f"{tmp_path}/some").collect()
    assert sorted(map(tuple, found)) == [
        (0, 1, 1, 512 * 1024), (0, 2, 100, 512 * 512), (0, 3, 2, -512 - 256 * 1024), (100, 1, 1, 512 * 1024), (100, 2, 0, 512 * 512), (100, 3, 2, -512)]
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert topk_search.nearest_embeddings(spark, f"{tmp_path}/none").count() == 0


def page(body, menu):
    return f"<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>{menu}</a></nav><div class='cookie-notice'>We use cookies</div><article>{body}<div class='comments'><p>{menu} said</p></div></article><footer>{menu}</footer>"


def test_articles_without_page_furniture(docs):
    # made-up pages of one host, and odd ones
    rows = [(i, "https://a.example/x", page(f"<h1>Title {i}</h1><p><b>First &amp; {i}<br>line<p>Second\n {i}</p>", f"menu{i}")) for i in range(12)]
    rows += [(20, None, "<p>alone</p>"), (21, "https://a.example/y", None), (22, "https://b.example", ""), (23, "https://a.example/z", "<div><p>other  form</p></div>")]
    found = {r.page_id: r.text for r in html_wrapper.extract_articles(docs(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i}\nFirst & {i} line\nSecond {i}" for i in range(12))
    assert (found[20], found[21], found[22], found[23]) == ("alone", "", "", "other form")


def articles(docs, hosts):
    """Texts of made-up pages, given as html bodies by host, in the same shape."""
    rows = [(f"{host} {i}", f"https://{host}.example/{i}", f"<html><body>{body}") for host, bodies in hosts.items() for i, body in enumerate(bodies)]
    found = {r.page_id: r.text for r in html_wrapper.extract_articles(docs(rows, "page_id string, url string, html string")).collect()}
    return {host: [found[f"{host} {i}"] for i in range(len(bodies))] for host, bodies in hosts.items()}


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(n))


def test_headlines_beside_long_text_are_kept(docs):
    one = [f"<article><h1>{words(i, 3)}</h1><p>{words(-i - 1, 90)}</p></article>" for i in range(9)]
    two = [f"<article><h1>{words(i, 3)}</h1><div class='body'><p>{words(50 + i, 60)}</p><p>{words(90 + i, 60)}</p></div></article>" for i in range(9)]
    found = articles(docs, {"one": one, "two": two})
    assert found["one"] == [f"{words(i, 3)}\n{words(-i - 1, 90)}" for i in range(9)]
    assert found["two"] == [f"{words(i, 3)}\n{words(50 + i, 60)}\n{words(90 + i, 60)}" for i in range(9)]


def test_template_of_copied_pages_and_second_layouts(docs):
    first = lambda i: f"<div class='a'><p>{words(i, 40)}</p><p>Written by our staff</p></div>"
    second = lambda i: f"<section><div class='b'><p>{words(i, 40)}</p><p>Photos may be printed freely</p></div></section>"
    found = articles(docs, {"host": [first(0)] * 3000 + [first(i) for i in range(1, 20)] + [second(i) for i in range(20, 26)]})["host"]
    assert found == [words(0, 40)] * 3000 + [words(i, 40) for i in range(1, 26)]


def test_template_lines_on_hosts_of_every_size(docs):
    line = "<p>Sign up for our weekly letter</p>"
    story = lambda i: f"<h1>{words(i, 3)}</h1><p>{words(-i - 1, 40)}</p>"
    hosts = {f"h{n}": [f"<article>{story(i)}{line if i != 5 else ''}</article>" for i in range(n)] for n in (2, 3, 6, 30)}
    found = articles(docs, hosts)
    assert all(found[f"h{n}"] == [f"{words(i, 3)}\n{words(-i - 1, 40)}" for i in range(n)] for n in (2, 3, 6, 30))


def test_near_copies_are_not_a_template(docs):
    same = "".join(f"<p>{words(i, 30)}</p>" for i in range(5))
    found = articles(docs, {"copies": [f"<article>{same}<p>{words(9, 30)} {i}</p></article>" for i in range(2)]})
    assert all(len(text.split("\n")) == 6 for text in found["copies"])


def test_template_lines_after_many_paragraphs(docs):
    long = [f"<article>{''.join(f'<p>{words(1000 * i + j, 5)}</p>' for j in range(350 + i))}<p>All rights are ours</p></article>" for i in range(8)]
    assert all(len(text.split("\n")) == 350 + i and "rights" not in text for i, text in enumerate(articles(docs, {"long": long})["long"]))


def test_articles_inside_marked_elements_are_kept(docs):
    story = lambda i: f"<h1>{words(i, 3)}</h1><p>{words(-i - 1, 40)}</p>"
    shapes = {
        "without": "<div class='site no-sidebar'>{}</div>",
        "beside": "<div class='content with-sidebar'>{}</div><div class='sidebar'><p>About us and our long history in this town</p></div>",
        "form": "<form id='page'><input name='q'>{}<div class='footer'>All rights are ours</div></form>",
        "widget": "<div class='widget'><nav><a href='/'>Home</a></nav>{}</div><div class='comments'><p>" + words(7, 90) + "</p></div>",
    }
    found = articles(docs, {name: [shape.format(story(i)) for i in range(n)] for n, (name, shape) in enumerate(shapes.items(), 1)})
    assert found == {name: [f"{words(i, 3)}\n{words(-i - 1, 40)}" for i in range(n)] for n, name in enumerate(shapes, 1)}


def test_headlines_in_headers_are_kept(docs):
    site = "<header class='site'><h1>Town News</h1><p>Since 1901</p></header>"
    one = [f"{site}<article><header><h1>{words(i, 3)}</h1><p>By our staff</p></header><p>{words(-i - 1, 40)}</p></article>" for i in range(6)]
    two = [f"<div class='post-header'><h1>{words(i, 3)}</h1></div><div><p>{words(-i - 1, 40)}</p></div>" for i in range(6)]
    want = [f"{words(i, 3)}\n{words(-i - 1, 40)}" for i in range(6)]
    assert articles(docs, {"one": one, "two": two}) == {"one": want, "two": want}


def test_headings_that_all_articles_share_are_kept(docs):
    recipe = lambda i: (f"<h2>Town Kitchen</h2><h1>{words(i, 3)}</h1><h2>Ingredients</h2><ul><li>{words(-i - 1, 4)}</li></ul>"
                        f"<h2>Method</h2><p>{words(100 + i, 40)}</p><h3>Our letter</h3><p>Sign up for our weekly letter</p>")
    found = articles(docs, {"recipes": [recipe(i) for i in range(6)]})["recipes"]
    assert found == [f"{words(i, 3)}\nIngredients\n{words(-i - 1, 4)}\nMethod\n{words(100 + i, 40)}" for i in range(6)]
