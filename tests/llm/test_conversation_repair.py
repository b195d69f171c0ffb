"""Repairs against a search through all cheapest edits. All turns are made up for the tests."""

import hashlib
import random
import re

from shopledger.llm.conversation_repair import Auction, INITIALS, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, cost string, whole int"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest_by_trying_all(turns):
    """Cost and edits by working back from the last turn; ``turns`` are (initial, fault) pairs."""
    after = {"": (0, ""), "s": (4, "II"), "u": (2, "I"), "a": (0, "")}
    for initial, fault in reversed(turns):
        here = {}
        for state in FOLLOWS:
            options = [(3 + after[state][0], "D" + after[state][1])]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if initial and initial in FOLLOWS[state]:
                    options.append((extra + after[initial][0], "K" + after[initial][1]))
                new = "a" if state == "u" else "u"
                options.append((2 + extra + after[new][0], "R" + after[new][1]))
            here[state] = min(options)
        for _ in range(3):
            for state in FOLLOWS:
                new = "a" if state == "u" else "u"
                here[state] = min(here[state], (2 + here[new][0], "I" + here[new][1]))
        after = here
    return after[""]


def test_auction_finds_the_first_of_the_cheapest_repairs():
    random.seed(11)
    faults = [None, "blank", "duplicate", "truncated"]
    for length in [*range(12)] * 60 + [200, 700]:
        turns = [(random.choice("suuaaa_"), random.choice(faults + [None] * 5)) for _ in range(length)]
        codes = [4 * INITIALS.index(initial) + faults.index(fault) for initial, fault in turns]
        assert Auction(codes).cheapest() == cheapest_by_trying_all([(i.strip("_"), f) for i, f in turns])


def turns_to_repair():
    return [
        (1, 0, "system", "Be brief.", "x", 1), (1, 1, "user", "Is rice in stock?", "x", 1), (1, 2, "assistant", "Yes.", "x", 1),
        (2, 1, "assistant", "Hello!", "x", 1), (2, 4, "user", "Price of tea", "x", 1),
        (3, None, "user", "First?", "x", 1), (3, 0, "user", None, "x", 1), (3, 1, None, "An answer.", "x", 1),
        (3, 2, "user", "Again?", "x", 1), (3, 2, "user", "Again?", "x", 1), (3, 3, "assistant", "So " * 400_000 + ".", "x", 1),
        (4, 1, "user", " \t", "x", 1),
        (None, None, "user", "No id?", "x", 1), (None, None, "assistant", "None.", "x", 1),
    ]


def test_report_names_faults_and_digests_the_result(spark):
    rows = {r.conv_id: r for r in repair_report(spark.createDataFrame(turns_to_repair(), SCHEMA)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.\nuser:Is rice in stock?\nassistant:Yes."))
    # keeping the truncated question and adding an answer costs 3 as well; D comes before K
    assert tuple(rows[2])[1:] == (2, 0, 0, 1, 0, 5, "IKD", digest("user:\nassistant:Hello!"))
    assert rows[3].audit == "KDRKDK" and rows[3].cost == 8 and (rows[3].blank, rows[3].duplicate) == (1, 1)
    assert tuple(rows[4])[1:] == (0, 1, 0, 0, 0, 3, "D", digest(""))
    assert len(rows) == 5


def test_edits_give_valid_conversations(spark):
    edits = repair_conversations(spark.createDataFrame(turns_to_repair(), SCHEMA)).collect()
    for conv_id in {e.conv_id for e in edits}:
        stays = [e for e in edits if e.conv_id == conv_id and e.edit != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in stays))
        assert all(e.text == "" and e.turn is None for e in stays if e.edit == "I")


def test_no_turns_give_no_rows(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
