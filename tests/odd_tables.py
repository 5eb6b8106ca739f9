"""Small test tables covering the edge cases the schemas allow. All data is synthetic."""

from __future__ import annotations

import html
import json
import math
import random
from datetime import datetime, timedelta

from tests.support import at

LARGE_ID = 2**62
LEXICON = [("gain", 3, 0, 0), ("loss", 0, 0, 3), ("flat", 0, 2, 0), ("рост", 2, 1, 0)]
STOP_WORDS = [("the",), ("is",), ("in",), ("don't",)]
SHEET_HEADER = ["Mock_Date", "Stock Name", "Tweet"]

_WORDS = 'gain LOSS flat the Рост café well-known Q4 $AAA don\'t a_b 株価 🔥 x,y "q" a\\b'.split()
_TICKERS = [
    "ZQVO",
    "QXLM",
    "A.B",
    "0042",
    "NEW",
    "new",
    " ZQVO",
    "NOPROFILE",
    "MUCHTOOLONG",
]
_RUNS = [at("03-10 00:00"), at("03-10 08:00:30"), at("03-10 16:00")]


def make_news_row(time_text: str, headline: str, publisher: str = "Wire") -> str:
    """Build the HTML for one news table row."""
    return (
        f'<tr><td align="right"> {time_text} </td>'
        f'<td><a class="tab-link-news" href="/n">{html.escape(headline)}</a>'
        f'<div class="news-link-right"><span>({publisher})</span></div></td></tr>'
    )


def make_quote_page(*rows: str) -> str:
    """Build the HTML for a quote page with the given news table rows."""
    return f'<html><body><table id="news-table">{"".join(rows)}</table></body></html>'


def make_profile_json(name: str | None, sector: str | None = None) -> str:
    return json.dumps(
        {"parent": {"longName": "Not this"}, "longName": name, "sector": sector}
    )


def _random_text(rng: random.Random) -> str:
    return rng.choice([" ", "\r\n", ", "]).join(
        rng.choices(_WORDS, k=rng.randint(0, 6))
    )


def _history(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate five weeks of history spanning New York's DST transition, which skips 02:30."""
    bars = []
    posts = []
    analyses = [(None, 0.5, "positive"), (LARGE_ID + 5000, 0.5, "negative")]
    time_offsets = [timedelta(hours=hours) for hours in (0, 2.5, 9.5, 10.5, 23.99)]
    labels = ["positive", "neutral", "negative"] * 3 + ["Positive", " neutral", None]
    days_by_company = {
        LARGE_ID: 35,
        -7: 35,
        3: 24,
        4: 9,
        5: 4,
        None: 6,
        LARGE_ID + 9: 6,
    }
    for company_id, n_days in days_by_company.items():
        for day in (
            at("02-08") + timedelta(days=35 - n_days + n) for n in range(n_days)
        ):
            for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 4])):
                prices = [rng.choice([None, *range(1, 9)]) for _ in range(4)]
                prices = [
                    price and (7.0 if company_id == 3 else price * 10.25)
                    for price in prices
                ]
                volume = rng.choice([None, 0, 100, 100, 2**31 + 5])
                bars.append(
                    (company_id, day + rng.choice(time_offsets), *prices, None, volume)
                )
            for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 4])):
                content = rng.choice(
                    [None, "gain", _random_text(rng), _random_text(rng)]
                )
                posts.append(
                    (
                        LARGE_ID + len(posts),
                        company_id,
                        content,
                        day + rng.choice(time_offsets),
                    )
                )
                for _ in range(rng.choice([0, 1, 1, 1, 3])):
                    score = rng.choice([None, 0.5, 0.625, 0.75, 1.0, 1.5])
                    analyses.append((posts[-1][0], score, rng.choice(labels)))
    posts.append(
        (LARGE_ID + len(posts), LARGE_ID, "gain " * 4000 + "tail", at("03-27 00:00"))
    )
    rng.shuffle(bars)
    return {
        "price": [(3 * n - 50, *bar) for n, bar in enumerate(bars)],
        "tweet_headline": posts,
        "analysis": [(n, *analysis) for n, analysis in enumerate(analyses)],
    }


def _random_time_near(rng: random.Random, fetched_at: datetime) -> datetime:
    return fetched_at.replace(second=0) - timedelta(
        hours=rng.choice([-1, 0, 5.5, 8, 8.5, 24, 30])
    )


def _raw_bars(rng: random.Random) -> list[tuple]:
    prices = [1.005, -2.675, 10.0, 12.344, 9999999999.99] * 8
    prices += [None, math.nan, math.inf, 1e10, 9999999999.996]
    invalid_times = [
        None,
        "",
        "Feb-30-24 09:30",
        "Mar-9-24 09:30",
        "Mar-10-24 24:00",
        "Mar-10-24 02:30\n",
    ]
    rows = []
    for ticker in _TICKERS:
        for fetched_at in _RUNS:
            for interval, row_no in [
                (bar_size, n) for bar_size in ("1h", "5m") for n in range(5)
            ]:
                time_text = f"{_random_time_near(rng, fetched_at):%b-%d-%y %H:%M}"
                time_text = rng.choice(
                    [
                        time_text,
                        time_text,
                        time_text,
                        time_text.upper(),
                        rng.choice(invalid_times),
                    ]
                )
                values = [*rng.choices(prices, k=5), rng.choice([None, 7, 2**33])]
                rows.append((ticker, fetched_at, interval, row_no, time_text, *values))
    return rows + rows[::7]


def _news_pages(rng: random.Random) -> list[tuple]:
    pages = [
        ("ZQVO", _RUNS[0], text)
        for text in (None, "", "<p>No news</p>", make_quote_page())
    ]
    for ticker in _TICKERS:
        for fetched_at in _RUNS:
            rows = []
            for _ in range(6):
                time_format = rng.choice(
                    ["%b-%d-%y %I:%M%p", "Today %I:%M%p", "%I:%M%p", "soon"]
                )
                headline = rng.choice(["gain", "loss & <more>", _random_text(rng)])
                row = make_news_row(
                    f"{_random_time_near(rng, fetched_at):{time_format}}",
                    headline,
                    rng.choice(["Wire", "(B) C"]),
                )
                malformed_row = rng.choice(
                    [row.replace("tab-", ""), row.replace("span", "b")]
                )
                rows += rng.choice(
                    [[row], [row], [row, row], [malformed_row], [f"<!-- {row} -->"]]
                )
            pages.append((ticker, fetched_at, make_quote_page(*rows)))
    return [(LARGE_ID + n, *fields) for n, fields in enumerate(pages + pages[4:9])]


def _tweet_sheets(rng: random.Random) -> list[tuple]:
    time_formats = [
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%SZ",
        "%Y-%m-%d %H:%M:%S+08:00",
    ]
    time_formats += ["%m/%d/%Y %H:%M:%S", "%Y-%m-%d", "2024-02-30 %H:%M:%S"]
    grids = [
        [],
        [SHEET_HEADER],
        [None, ["x"]],
        [SHEET_HEADER, None, [], [None, None, None]],
    ]
    sheets = [("stock_tweets", _RUNS[0], grid) for grid in grids]
    for fetched_at in _RUNS * 4:
        header = SHEET_HEADER + rng.sample(
            ["Date", "Company Name", "Likes", "Tweet"], 2
        )
        rng.shuffle(header)
        grid = [header]
        for _ in range(12):
            cells = {
                "Mock_Date": f"{_random_time_near(rng, fetched_at):{rng.choice(time_formats)}}",
                "Date": f"{_random_time_near(rng, fetched_at):{rng.choice(time_formats)}}",
                "Stock Name": rng.choice(_TICKERS[:7]),
            }
            row = [
                cells.get(name, rng.choice(["gain", _random_text(rng)]))
                for name in header
            ]
            grid += rng.choice([[row], [row], [row, row], [row[:3]]])
        sheets.append(
            (rng.choice(["stock_tweets"] * 5 + ["Stock_Tweets"]), fetched_at, grid)
        )
    return [(n - 2, *fields) for n, fields in enumerate(sheets + sheets[4:7])]


def _load_audit(rng: random.Random) -> list[tuple]:
    rows = [
        (
            batch_id,
            rng.choice(_RUNS),
            feed,
            attempt,
            rng.choice([None, 0, 5, 70]),
            succeeded,
        )
        for batch_id in range(12)
        for feed in ("prices", "news", "tweets", "News")
        for attempt in range(1, rng.randint(1, 4))
        for succeeded in [rng.choice([True, True, True, False, None])]
    ]
    return rows + rows[::3]


def _published_forecasts(rng: random.Random) -> list[tuple]:
    values = [7.0, 41.0, 50.5, 10.25, -3.0] * 3 + [None, math.nan, -math.inf]
    rows = []
    for _ in range(300):
        day = at("02-05") + timedelta(days=rng.randrange(45))
        published_at = day + timedelta(hours=rng.choice([-8, -8, 0, 2.5, 9, 400]))
        ticker = rng.choice(_TICKERS[:3] * 3 + _TICKERS)
        rows.append((ticker, published_at, day.date(), rng.choice(values)))
    return [(LARGE_ID - n, *row) for n, row in enumerate(rows + rows[::9])]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, duplicates, orphans, large IDs, bad timestamps and non-Latin text."""
    rng = random.Random(seed)
    return {
        "company": [
            (LARGE_ID, "Twin Inc.", "ZQVO", "Tech"),
            (-7, "Twin Inc.", "QXLM", "Tech"),
            (3, "Société 株", "A.B", None),
            (4, "Brief", "0042", None),
            (5, "Briefer", "JVRK", "tech"),
            (6, "Silent", "O'Q", ""),
        ],
        **_history(rng),
        "raw_bars": _raw_bars(rng),
        "news_pages": _news_pages(rng),
        "tweet_sheets": _tweet_sheets(rng),
        "watchlist": [
            (t,) for t in "ZQVO ZQVO QXLM A.B NEW NEW NOPROFILE MUCHTOOLONG".split()
        ],
        "company_profiles": [
            ("NEW", at("01-01"), make_profile_json("Old name")),
            ("NEW", at("02-01"), make_profile_json('Néw "Co"')),
            ("NEW", at("02-01"), make_profile_json('Néw "Co"')),
            ("MUCHTOOLONG", at("02-01"), make_profile_json("Long")),
            ("ZQVO", at("02-01"), make_profile_json("Renamed")),
        ],
        "load_audit": _load_audit(rng),
        "published_forecasts": _published_forecasts(rng),
        "stop_words": STOP_WORDS,
        "sentiment_lexicon": LEXICON,
    }
