"""Handwritten cases for each extraction rule and the dashboard edge cases.

All names and transcript text below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plenario.config import NO_ROLL_CALL, Filters
from plenario.operators import cleaning, dating, dedup, filters, mentions, passages, reports, roster
from plenario.operators.ordering import global_position, position_within
from plenario.sources.transcripts import corpus_inventory, corpus_read_check, transcript_scan

# A made-up roster: Ana Lira ranks before Zé Brito.
ROSTER_ROWS = [("Ana Lira", 1, ["Ana Lira", "Ana"]), ("Zé Brito", 2, ["Zé Brito", "Zé"])]
T0 = dt.datetime(2025, 1, 1)


def files_df(spark, items):
    rows = [(path, len(data), T0, bytearray(data)) for path, data in items]
    return spark.createDataFrame(rows, "path string, n_bytes long, modified_at timestamp_ntz, content binary")


def scan_of(spark, texts):
    return transcript_scan(files_df(spark, [(f"doc{i}.txt", t.encode("utf-8")) for i, t in enumerate(texts)]))


def roster_of(spark, rows):
    return spark.createDataFrame(rows, "member string, member_rank int, aliases array<string>")


@pytest.fixture(scope="module")
def members(spark):
    return roster_of(spark, ROSTER_ROWS)


def one(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


def by_source(df, col):
    return {r["source"]: r[col] for r in df.collect()}


# Scan ----------------------------------------------------------------------------

def test_scan_skips_subfolders_and_other_suffixes_and_flags_bad_utf8(spark):
    files = files_df(spark, [
        ("a.txt", "linha 1\r\nlinha 2\rfim".encode()),
        ("antigos/a.txt", b"x"),
        ("notes.srt", b"x"),
        ("UPPER.TXT", b"x"),
        ("bad.txt", b"ol\xe1"),
        ("empty.txt", b""),
    ])
    rows = {r["source"]: r for r in transcript_scan(files).collect()}
    assert set(rows) == {"a.txt", "bad.txt", "empty.txt"}
    assert rows["a.txt"]["text"] == "linha 1\nlinha 2\nfim"
    assert rows["bad.txt"]["readable"] is False and rows["bad.txt"]["text"] is None
    assert rows["empty.txt"]["readable"] is True and rows["empty.txt"]["text"] == ""
    inv = corpus_inventory(files).collect()[0]
    assert (inv["n_files"], inv["n_txt"], inv["txt_bytes"]) == (5, 3, len("linha 1\r\nlinha 2\rfim".encode()) + 3)
    check = {r["source"]: r for r in corpus_read_check(files).collect()}
    assert check["bad.txt"]["n_chars"] is None and check["a.txt"]["n_chars"] == 19


# Dates ---------------------------------------------------------------------------

def test_numeric_date_any_year(spark):
    # A DD/MM/YYYY date inside a sentence.
    df = passages.numeric_dates(scan_of(spark, ["Publicado no mural (17/08/2023), corrigido a 19/08/2023.",
                                                 "Data 31/02/2025", "sem data"]))
    got = by_source(df, "numeric_date")
    assert got == {"doc0.txt": dt.date(2023, 8, 17), "doc1.txt": None, "doc2.txt": None}


def test_body_date_skips_impossible_day_and_keeps_case(spark):
    df = dating.body_dates(scan_of(spark, [
        "45 de maio de 2025 e 6 de MARÇO de 2025",
        "31 de fevereiro de 2025 e 2 de março de 2025",
        "1 de maio de 2019",
        "x" * 4990 + " 5 de maio de 2025",
    ]))
    got = by_source(df, "body_date")
    assert got["doc0.txt"] == dt.date(2025, 3, 6)
    assert got["doc1.txt"] is None
    assert got["doc2.txt"] is None
    assert got["doc3.txt"] is None


@pytest.mark.parametrize("title, expected", [
    ("Sessão 07.03.25", dt.date(2025, 3, 7)),
    ("Sessão 07/03/2023", None),
    ("Sessão 14/08/2025", dt.date(2025, 8, 14)),
    ("Sessão de 5 de Agosto de 2025", dt.date(2025, 8, 5)),
    ("2025-08-26 ordinária", dt.date(2026, 8, 25)),
    ("Sessão 31/02/2025", None),
    ("Sessão sem data", None),
])
def test_title_date_formats(spark, title, expected):
    df = spark.createDataFrame([(title,)], "title string")
    assert one(df.select(dating.dates.title_date(F.col("title")).alias("d")), "d") == expected


def test_page_titles_unescape_and_skip_empty(spark):
    pages = spark.createDataFrame([
        ("vid00000001", 200, T0, '{"title":"","x":1,"title":"Sess\\u00e3o 07.03.25"}'),
        ("vid00000002", 200, T0, '{"title":"Sessão março"}'),
        ("vid00000003", 200, T0, '{"title":"broken\\"}'),
        ("vid00000004", 404, T0, None),
        ("vid00000001", 200, T0, '{"title":"","x":1,"title":"Sess\\u00e3o 07.03.25"}'),
    ], "video_id string, status_code int, fetched_at timestamp_ntz, html string")
    got = {r["video_id"]: r["title"] for r in dating.page_titles(pages).collect()}
    assert got == {"vid00000001": "Sessão 07.03.25", "vid00000002": "Sessão março", "vid00000003": None}


def test_video_id_from_url_in_first_five_lines_else_file_name(spark):
    url = "https://videos.example.invalid/watch?v=AAAAAAAAAAAx"
    texts = [url + "\nresto", "\n".join(["l"] * 5) + "\n" + url]
    files = files_df(spark, [("plain.txt", texts[0].encode()),
                             ("video-BBBBBBBBBBB-ytranscript.txt", texts[1].encode())])
    got = by_source(dating.video_ids(transcript_scan(files)), "video_id")
    assert got == {"plain.txt": "AAAAAAAAAAA", "video-BBBBBBBBBBB-ytranscript.txt": "BBBBBBBBBBB"}


# Mentions ------------------------------------------------------------------------

def test_bill_mentions_spellings_offsets_and_emoji(spark):
    text = "😀PL 7/2025, PL 1234/2025, PL n° 8/2025, PL 9/2023, Projeto de\nLei nº 012/2025 e PL 7/2025"
    rows = mentions.bill_mentions(scan_of(spark, [text])).orderBy("offset").collect()
    assert [(r["offset"], r["bill_id"]) for r in rows] == [(1, "7/2025"), (text.index("Projeto"), "012/2025"),
                                                           (text.rindex("PL 7"), "7/2025")]
    firsts = mentions.first_mentions(scan_of(spark, [text])).collect()
    assert sorted((r["bill_id"], r["offset"]) for r in firsts) == [("012/2025", text.index("Projeto")),
                                                                    ("7/2025", 1)]


def test_formal_reference_and_vote_blocks(spark):
    # Two voting passages, each cut before its outcome word, and an earlier mention without one.
    text = ("Leitura do Projeto de Lei nº 31/2022 pela mesa. Abrimos a votação do projeto que trata das praças, "
            "nº 31/2022, com oito votos: aprovado. Depois, votação do projeto das feiras, sem quórum, rejeitado.")
    scan = scan_of(spark, [text])
    assert one(passages.formal_bill_refs(scan), "bill_ref") == "31/2022"
    blocks = [row["block"] for row in passages.vote_blocks(scan).orderBy("block_no").collect()]
    assert [block.strip() for block in blocks] == [
        "votação do projeto que trata das praças, nº 31/2022, com oito votos:", "votação do projeto das feiras, sem quórum,"]


def test_search_classes_cover_accented_letters(spark):
    view = spark.createDataFrame([("1/2025",), ("Célia",)], "bill_id string")
    assert [row[0] for row in filters.bill_filter(view, r"c\wlia").collect()] == ["Célia"]


def test_file_name_id_and_first_roster_match(spark):
    # Expected rows worked out by hand from the rules.
    names = ["video-abcDEF12345-ytranscript.txt", "sessao_ordinaria_1.txt"]
    scan = transcript_scan(files_df(spark, [(name, b"sem endereco") for name in names]))
    assert by_source(dating.video_ids(scan), "video_id") == {names[0]: "abcDEF12345", names[1]: None}


def test_context_window_is_clipped(spark):
    text = "a" * 1500 + "PL 7/2025" + "b" * 3000
    row = mentions.mention_contexts(scan_of(spark, [text])).collect()[0]
    assert row["offset"] == 1500
    assert row["context"] == text[500:3500]


@pytest.mark.parametrize("phrase, expected", [
    ("PL 7/2025 não foi aprovado", "Aprovado (Votação Simbólica)"),
    ("PL 7/2025 encaminhado para a comissão", "Não identificado"),
    ("PL 7/2025 encaminhado à CCJ", "Encaminhado para Comissão"),
    ("PL 7/2025 foi aprovada", "Não identificado"),
    ("em votação, aprovado\n PL 7/2025", "Aprovado (Votação Simbólica)"),
    ("em votação\naprovado PL 7/2025", "Não identificado"),
    ("PL 7/2025 rejeitado", "Rejeitado"),
    ("PL 7/2025 em discussao", "Em Discussão"),
])
def test_status_rules(spark, phrase, expected):
    assert one(mentions.mention_status(scan_of(spark, [phrase])), "status") == expected


def test_author_by_cue_prefers_roster_order(spark, members):
    text = "PL 7/2025 de autoria do vereador Zé com apoio de Ana"
    assert one(mentions.author_by_cue(scan_of(spark, [text]), members), "author") == "Ana Lira"


def test_author_cue_gaps_cannot_cross_lines(spark, members):
    text = "PL 7/2025 de autoria\ndo vereador Zé"
    assert one(mentions.author_by_cue(scan_of(spark, [text]), members), "author") is None


def test_author_by_proximity_start_limit(spark, members):
    near = "PL 7/2025 " + "x" * 138 + " vereador Zé fala"
    far = "PL 7/2025 " + "x" * 139 + " vereador Zé fala"
    scan = scan_of(spark, [near, far])
    got = by_source(mentions.author_by_proximity(scan, members), "author")
    assert near.index("vereador") == 150 - 1 and far.index("vereador") == 150
    assert got == {"doc0.txt": "Zé Brito", "doc1.txt": None}


def test_attendance_whole_words_and_sentinel(spark, members):
    scan = scan_of(spark, ["chamada dos vereadores: Zé, Ana ausente. Peço silêncio",
                           "chamada dos vereadores: Zé, Ana.",
                           "chamada dos vereadores: Anabela. Peço"])
    rows = {r["source"]: r for r in mentions.attendance(scan, members).collect()}
    assert rows["doc0.txt"]["attendees"] == ["Ana Lira", "Zé Brito"]
    assert rows["doc1.txt"]["attendee_text"] == NO_ROLL_CALL
    assert rows["doc2.txt"]["attendees"] == []


def test_roster_aliases_keep_priority(spark):
    df = spark.createDataFrame(ROSTER_ROWS, "member string, member_rank int, aliases array<string>")
    got = sorted(tuple(r) for r in roster.roster_aliases(df).collect())
    assert got == [("Ana Lira", 1, "Ana", 2), ("Ana Lira", 1, "Ana Lira", 1),
                   ("Zé Brito", 2, "Zé", 2), ("Zé Brito", 2, "Zé Brito", 1)]


# Dashboard edges -----------------------------------------------------------------

ARCHIVE = "row_no long, session_date string, bill_id string, author string, status string, votes string, " \
          "attendees string, source string"


def archive(spark, rows):
    return spark.createDataFrame(rows, ARCHIVE)


def test_clean_load_coerces_trims_and_rejects(spark):
    rows = [
        (1, " 2025-09-23 ", "\t07/2025 ", " Ana Lira", "Rejeitado  ", "N/A", "", "a.txt"),
        (2, "2025-02-30", "1/2025", None, "", "", "x", "a.txt"),
        (3, "23/09/2025", "1/2025", "Ana", "Rejeitado", None, None, "a.txt"),
        (4, "2014-09-23", "1/2025", "Ana", "Rejeitado", "3", None, "a.txt"),
    ]
    clean = cleaning.clean_mentions(archive(spark, rows)).collect()
    assert len(clean) == 1
    r = clean[0]
    assert (r["bill_id"], r["author"], r["status"], r["votes"], r["attendees"]) == (
        "07/2025", "Ana Lira", "Rejeitado", None, None)
    assert (r["month_name"], r["quarter"]) == ("September", 3)
    rejects = {x["row_id"]: x["reason"] for x in cleaning.clean_rejects(archive(spark, rows)).collect()}
    assert rejects == {2: "bad_date", 3: "bad_date", 4: "before_cutoff"}
    coerced = {x["row_id"]: x for x in cleaning.coerce_and_trim(archive(spark, rows)).collect()}
    assert coerced[2]["author"] == "nan" and coerced[2]["status"] == "nan"


def test_period_is_inclusive_of_both_ends(spark):
    rows = [(1, "2025-09-23", "1/2025", "A", "x", None, None, "s"),
            (2, "2025-08-24", "1/2025", "A", "x", None, None, "s"),
            (3, "2025-08-23", "1/2025", "A", "x", None, None, "s")]
    clean = cleaning.clean_mentions(archive(spark, rows))
    kept = sorted(r["row_id"] for r in filters.period_filter(clean, "last_30").collect())
    assert kept == [1, 2]


def test_empty_view_gives_zero_rate_and_na_author(spark):
    clean = cleaning.clean_mentions(archive(spark, [(1, "2025-09-23", "1/2025", "A", "x", None, None, "s")]))
    empty = filters.dashboard_filters(clean, Filters(authors=("nobody",)))
    assert tuple(reports.kpi_approval_rate(empty).collect()[0]) == (0, 0.0)
    assert tuple(reports.most_active_author(empty).collect()[0]) == ("N/A", "N/A", None)


def test_rankings_break_ties_by_name(spark):
    rows = [(i, "2025-09-23", "1/2025", name, "Aprovado", None, None, "s")
            for i, name in enumerate(["B", "A", "C", "B", "A", "C"])]
    clean = cleaning.clean_mentions(archive(spark, rows))
    assert [r["author"] for r in reports.top_authors(clean, 2).collect()] == ["A", "B"]


def test_positions_are_stable_under_repartition(spark):
    df = spark.range(0, 500).select(
        (F.col("id") % 7).cast("string").alias("bill_id"), (F.col("id") % 13).alias("session_date"),
        F.col("id").alias("row_id"))
    expected = sorted((r["row_id"], r["step"]) for r in position_within(df, ["bill_id"], ["session_date", "row_id"], "step").collect())
    again = sorted((r["row_id"], r["step"]) for r in
                   position_within(df.repartition(5), ["bill_id"], ["session_date", "row_id"], "step").collect())
    assert expected == again
    brute = {}
    for row_id in range(500):
        brute.setdefault(str(row_id % 7), []).append((row_id % 13, row_id))
    steps = {rid: i + 1 for rows in brute.values() for i, (_, rid) in enumerate(sorted(rows))}
    assert dict(expected) == steps
    pos = sorted((r["row_id"], r["position"]) for r in global_position(df, ["row_id"], descending=["row_id"]).collect())
    assert pos == [(i, 500 - i) for i in range(500)]


def test_dedup_is_idempotent_and_keeps_first_row(spark):
    rows = [(3, "2025-09-23", "1/2025", "A", "x", None, None, None),
            (1, "2025-09-23", "1/2025", "B", "x", None, None, None),
            (2, "2025-09-23", "1/2025", "C", "x", None, None, "s")]
    clean = cleaning.clean_mentions(archive(spark, rows))
    once = dedup.dedup_clean(clean)
    assert sorted(r["row_id"] for r in once.collect()) == [1, 2]
    assert sorted(r["row_id"] for r in dedup.dedup_clean(once).collect()) == [1, 2]


def test_members_are_matched_in_roster_order_and_as_whole_words(spark):
    table = roster_of(spark, ROSTER_ROWS + [("Tavares Um", 3, ["Tavares"]), ("Tavares Dois", 4, ["Tavares"])])
    scan = scan_of(spark, ["PL 7/2025 de autoria do vereador Zé com apoio de Ana",
                           "PL 7/2025, fala o vereador ZÉ BRITO agora",
                           "chamada dos vereadores: Tavares, Anabela e ZÉ. Peço"])
    cue = by_source(mentions.author_by_cue(scan, table), "author")
    assert cue["doc0.txt"] == "Ana Lira" and cue["doc1.txt"] is None
    near = by_source(mentions.author_by_proximity(scan, table), "author")
    assert near["doc1.txt"] == "Zé Brito"
    att = by_source(mentions.attendance(scan, table), "attendees")
    assert att["doc2.txt"] == ["Zé Brito", "Tavares Um", "Tavares Dois"]
    assert att["doc0.txt"] == []


@pytest.mark.parametrize("extra", [0, 3000])
def test_roster_size_does_not_change_matches(spark, extra):
    fillers = [(f"Suplente {i}", 10 + i, [f"Suplente {i}"]) for i in range(extra)]
    table = roster_of(spark, [("İlker Sá", 1, ["İlker"]), ("Sem Nome", 2, [None, ""]), ("Nulo", 3, None),
                              (r"A\E.B", 4, [r"A\E.B"])] + fillers)
    scan = scan_of(spark, [r"chamada dos vereadores: ilker e a\e.b. Peço", "chamada dos vereadores: AxB. Peço"])
    att = by_source(mentions.attendance(scan, table), "attendees")
    assert att == {"doc0.txt": ["İlker Sá", r"A\E.B"], "doc1.txt": []}
