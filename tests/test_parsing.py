"""Fuzz tests comparing the PGN parsing expressions with a pure-Python reference parser."""

import random
import re
import string

import pytest

from plylake.operators import parsing, replay
from tests.support import rows, table

PGN_FRAGMENTS = [
    *[
        '\n[A "x"]\n',
        '[B ""]',
        '[A "é"y"] \t\r\n',
        '[C_1 "]"]\n',
        '[A"x"]',
        '[É "x"]\n',
        '"]',
        "[",
    ],
    *["\n", "\n\n", "\r\n", "\r", " ", " ", "\t", "\v", "\f", "\x85", "\N{BOM}", "\0"],
    *["{", "}", ";", "(", ")", "(", ")", "$", "$1", "!", "?", ".", "1.", "12...", "3"],
    *[" e4 ", "e5", " Nf3", "Nf6 ", "1-0", " 0-1 ", "1/2-1/2", "*", "🏆"],
]
TAG_LINE_PATTERN = re.compile(r'\[(\w+) "(.*)"\][ \t]*', re.ASCII)


def reference_parse_games(content: str) -> list[tuple[list[tuple[str, str]], str]]:
    games, follows_tag = [], False
    for line in content.removeprefix("\N{BOM}").replace("\r\n", "\n").split("\n"):
        tag = TAG_LINE_PATTERN.fullmatch(line)
        if tag and not follows_tag or not games and line.strip(string.whitespace):
            games.append(([], []))
        if tag:
            games[-1][0].append(tag.groups())
        elif games:
            games[-1][1].append(line)
        follows_tag = bool(tag)
    return [(tags, "\n".join(lines).strip(string.whitespace)) for tags, lines in games]


def reference_parse_main_line(movetext: str) -> tuple[str, int, str | None]:
    main_line, depth, comment_end = "", 0, None
    for character in movetext:
        if comment_end:
            comment_end = None if character == comment_end else comment_end
        elif character in "{;()":
            comment_end = {"{": "}", ";": "\n"}.get(character)
            depth = max(depth + (character == "(") - (character == ")"), 0)
            main_line += " "
        elif depth == 0:
            main_line += character
    tokens = re.findall(r"\S+", re.sub(r"\$\d+|\d+\.+|[!?]", " ", main_line), re.ASCII)
    result_token = next(
        (token for token in tokens if token in ("1-0", "0-1", "1/2-1/2", "*")), None
    )
    moves = tokens[: tokens.index(result_token)] if result_token else tokens
    return " ".join(moves), len(moves), result_token


@pytest.fixture(scope="module")
def contents() -> dict[str, str]:
    rng = random.Random(2)
    return {
        f"{n:04d}": "".join(rng.choices(PGN_FRAGMENTS, k=n % 40)) for n in range(6000)
    }


@pytest.fixture
def raw_games(spark, contents):
    records = [
        {"source_file": name, "content": content} for name, content in contents.items()
    ]
    return parsing.split_games(table(spark, "bronze_files", records))


@pytest.fixture(scope="module")
def games(contents) -> list[tuple]:
    return [
        (name, index, *game)
        for name, content in contents.items()
        for index, game in enumerate(reference_parse_games(content))
    ]


def test_game_splitting_matches_reference(raw_games, games):
    expected = [
        (name, index, len(tags), movetext) for name, index, tags, movetext in games
    ]
    assert rows(parsing.extract_game_sections(raw_games)) == expected


def test_tags_match_reference(raw_games, games):
    expected = [
        (name, index, *tag)
        for name, index, tags, _ in games
        for tag in dict(tags).items()
    ]
    assert rows(parsing.extract_game_tags(raw_games)) == sorted(expected)


def test_main_lines_match_reference_before_and_after_normalization(raw_games, games):
    expected = [
        (name, index, *reference_parse_main_line(movetext))
        for name, index, _, movetext in games
    ]
    assert rows(parsing.main_lines(raw_games)) == expected
    normalized_df = parsing.normalize_pgn_texts(raw_games).selectExpr(
        "source_file", "full_pgn AS content"
    )
    reparsed = rows(
        parsing.main_lines(parsing.split_games(normalized_df)), "source_file", "moves"
    )
    assert reparsed == sorted((name, moves) for name, _, moves, _, _ in expected)


def test_replay_main_line_matches_reference(spark, games):
    def replay_texts(texts):
        records = [
            {"year": index, "full_pgn": f"1. {text}"}
            for index, text in enumerate(texts)
        ]
        games_df = table(spark, "silver_games", records)
        return rows(replay.replay(games_df, ["year"], ["ucis", "bad_token"]))

    movetexts = [movetext for *_, movetext in games]
    assert replay_texts(movetexts) == replay_texts(
        reference_parse_main_line(text)[0] for text in movetexts
    )
