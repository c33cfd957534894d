from labelwork.llm import html_extraction as hx

# Pages made up for the tests.
ARTICLE = "<h1>Title {i}</h1><p>Some <b>bo</b>ld text &amp; more {i}<br>after<p>Second\n  part, number {i}.</p>"
SITES = {
    "semantic": "<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy {i}</div>"
                "<article>%s<aside>Aside {i}</aside></article><section id=comments><p>Reader says {i}</p></section>"
                "<footer>&copy; {i}</footer></body></html>" % ARTICLE,
    "plain": "<body><div id=top-menu>Home News</div><div class=wrap><div class=side-bar-links><form>Search</form></div><div class=text>%s"
             "<div>Follow our channel</div></div></div><script>var x = '</p>';</script>" % ARTICLE,
}


def expected(i):
    return f"Title {i} Some bold text & more {i} after Second part, number {i}."


def test_articles_of_two_kinds_of_sites(spark):
    rows = [(k * 100 + i, f"https://www.{name}.example/{i}", page.format(i=i), "x")
            for k, (name, page) in enumerate(SITES.items()) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    out = {r.page_id: " ".join(r.blocks) for r in hx.extract_articles(pages).collect()}
    assert out == {p: expected(p % 100) for p, *_ in rows}


def test_words_in_a_class_do_not_condemn_the_article():
    text, menu = "<h1>Title</h1><p>All of the article's own text</p>", "<nav>Home News</nav><div class=ad>Buy</div>"
    for page in (f"<body class='single has-sidebar'>{menu}{text}</body>", f"<body>{menu}<div id=notice-of-meeting>{text}</div></body>",
                 f"<body>{menu}<div class=topic-social>{text}</div></body>", f"<body><form action=/>{menu}{text}</form></body>",
                 f"<body>{menu}{text}<section class=comments><p>{'Readers say more than the author. ' * 9}</p></section></body>"):
        assert hx.article_blocks(hx.read_page(page), None) == ["Title", "All of the article's own text"], page


def test_long_notices_go_and_copies_stay(spark):
    notice = "Follow our channel for updates on every story that we publish, day and night, wherever you are."
    own = lambda i: f"<p>Story {i} " + f"tells {i} things in its own words and at its own length. " * 4 + "</p>"
    rows = [(i, "http://a.example/", f"<body><div class=text>{own(i)}<div>{notice}</div></div></body>") for i in range(12)]
    rows += [(100 + i, "http://b.example/", f"<body><div class=text>{own(0)}</div></body>") for i in range(12)]
    out = {r.page_id: r.blocks for r in hx.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(len(b) == 1 and b[0].startswith(f"Story {i % 100 if i < 100 else 0} ") for i, b in out.items()) and len(out) == 24


def test_odd_pages(spark):
    copies = "<body><nav>m</nav><article><p>Same words on every page</p></article></body>"
    rows = [(1, None, None), (2, "", ""), (3, "http://[bad", "no tags at all"), (4, "http://a.b/", "<article>cut <b>of"),
            (5, "http://a.b/", "<p title='a > b'>1 < 2 &lt; 3 &am</p"), (None, None, "<script>never closed"),
            *((i, "http://same.example/", copies) for i in (6, 7, 7))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = [(r.page_id, " ".join(r.blocks)) for r in hx.extract_articles(pages).collect()]
    same = "Same words on every page"
    assert sorted(out, key=str) == sorted([(1, ""), (2, ""), (3, "no tags at all"), (4, "cut of"), (5, "1 < 2 < 3 &am</p"),
                                           (None, ""), (6, same), (7, same), (7, same)], key=str)
    assert hx.extract_articles(pages.limit(0)).count() == 0


def test_places_of_an_element():
    page = hx.read_page("<div class='a b1'><p>x<p>y</div><nav><ul><li>z</ul></nav>")
    assert [e.place for e in page.elements] == ["/div.a-b", "/div.a-b/p", "/div.a-b/p", "/nav", "/nav/ul", "/nav/ul/li"]
    assert [e.chrome for e in page.elements] == [False] * 3 + [True] * 3
