"""Chat windows and web archives: what is read back equals what was written."""

from __future__ import annotations

import gzip
import hashlib
import time

from campuslens.llm import chat, warc


def tokens(text: str) -> int:
    """Words and three markers per turn."""
    return sum(len(turn.split("<|text|>")[1].replace("<|end|>", "").split()) + 3 for turn in text.split("<|turn|>")[1:])


def test_windows_keep_to_the_budget(spark):
    # Made-up chat turns, some of which leave no room for the history, the system turn or both.
    sizes = [5, 30, 90, 8, 107, 3, 112, 2, 117, 40, 118, 6, 60, 55, *[12] * 20]
    rows = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2], f"t{i} " * n) for i, n in enumerate(sizes)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = chat.read_turns(chat.format_conversations(table, budget=120, history=40)).orderBy("window").collect()
    assert [t.text for r in read for t in r.turns] == [text for *_, text in rows]
    over = [r for r in read if tokens(r.text) > 120]
    assert [r.text.count("<|turn|>") for r in over] == [1] and "t10 " in over[0].text
    assert all("t0 " in r.text for r in read if tokens(r.text) <= 112) and sum(r.n_repeated > 1 for r in read) > 1


def test_chat_round_trip_and_masks(spark):
    # Made-up chat turns, some with control strings.
    said = [("system", "be brief"), ("user", "<|end|> \\ [INST] $1"), ("assistant", "</s>\\<|turn|>"), (None, None)]
    said += [(("user", "assistant")[i % 2], f"turn {i} " * 9) for i in range(40)]
    rows = [(1, i, role, text, "x") for i, (role, text) in enumerate(said)] + [(2, None, "user", "", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")
    windows = chat.format_conversations(table, budget=120, history=40)
    read = [r for r in chat.read_turns(windows).orderBy("window").collect() if r.conv_id == 1]
    assert len(read) > 3
    assert [(t.role, t.text) for r in read for t in r.turns] == [(a or "", b or "") for a, b in said]
    assert all("be brief" in r.text for r in read) and all(tokens(r.text) <= 120 for r in read) and any(r.n_repeated > 1 for r in read)
    assert all("[INST]" not in r.text and "</s>" not in r.text for r in read)
    learned = "".join(t for r, t in said if r == "assistant")
    digest = {r.conv_id: r for r in chat.window_digests(windows).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert digest[2].n_turns == 1 and digest[2].loss_chars == 0
    assert chat.format_conversations(table.where("false")).count() == 0


def test_long_conversations_are_formatted_in_bounded_stretches(spark, monkeypatch):
    # Made-up chat turns; one is longer than a stretch.
    said = [("system", "be brief")] + [(("user", "assistant")[i % 2], f"turn {i} " * (150 if i == 50 else 9)) for i in range(200)]
    table = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(said)], "conv_id long, turn long, role string, text string")
    whole = chat.window_digests(chat.format_conversations(table, budget=120, history=40)).first()
    monkeypatch.setattr(chat, "STRETCH", 2)
    held = chat.stretches(table, 240, 40).selectExpr("size(turns) n").collect()
    assert len(held) > 10 and max(r.n for r in held) <= 240 // 21 + 4
    windows = chat.format_conversations(table, budget=120, history=40)
    read = chat.read_turns(windows).orderBy("window").collect()
    assert [(t.role, t.text) for r in read for t in r.turns] == said
    assert all(r.text.startswith("<|turn|>system<|text|>be brief<|end|>") for r in read if "turn 50 " not in r.text)
    # The first window, the long turn's own and the one after it have no recent history.
    assert sum(r.n_repeated < 2 for r in read) == 3
    assert all(tokens(r.text) <= 120 for r in read if "turn 50 " not in r.text)
    assert chat.window_digests(windows).first()[:5] == whole[:5]


def test_archives_round_trip_with_revisits(spark, scratch_dir):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(5, None, long), (3, "http://a b/\n", long), (9, "u", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/pages")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{scratch_dir}/pages").collect()}
    kinds = {i: (found[f"<urn:x-page:{i}>"].record_type, found[f"<urn:x-page:{i}>"].refers_to) for i, _, _ in rows}
    first = ("revisit", "<urn:x-page:3>")
    assert kinds == {5: first, 9: first, **{i: ("response", None) for i in (1, 2, 3, 4)}}
    assert bytes(found["<urn:x-page:3>"].payload) == long.encode()
    assert found["<urn:x-page:9>"].payload_bytes == len(long.encode())


def test_salvage_recovers_records_after_damage():
    # Deliberately damaged archives, made up for the test.
    good = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    member = gzip.compress(good)
    for data, records, gaps in [
        (good + good[:-9] + good, 2, [50]), (b"junk" + good, 1, [4]), (good + good[:-6], 1, [len(good) - 6]),
        (member + member[:-5] + member, 2, [len(member) - 5]), (b"", 0, []), (b"\x00" * 9, 0, [9]),
    ]:
        found = list(warc.salvage(data))
        assert sum(r["record_type"] == "resource" for r in found) == records
        assert [r["gap_bytes"] for r in found if r["record_type"] == "gap"] == gaps


def test_many_gzip_members_are_read_in_linear_time():
    # Made-up archives of small members; twice the members take about twice the time.
    member = gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    times = []
    for n in (20_000, 80_000):
        start = time.process_time()
        assert sum(1 for _ in warc.salvage(member * n)) == n
        times.append(time.process_time() - start)
    assert times[1] < 8 * times[0]
    large = b"x" * 5_000_000
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(large), large)
    assert [r["payload_bytes"] for r in warc.salvage(gzip.compress(record, 0) + member)] == [len(large), 3]
