import heapq
import random

from pyspark.sql import functions as F

from clicklens.llm import turns as T


def direct(roles, faults):
    """Cheapest edits by search over turns and the role that is due."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(roles) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 3, audit + "I", i, due))
        if i < len(roles):
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, last))
            if faults[i] not in "bd":
                extra = 3 * (faults[i] == "t")
                heapq.heappush(queue, (cost + extra + 3 * (roles[i] != due), audit + ("K" if roles[i] == due else "R"), i + 1, due))
                if roles[i] == "s" and last == "":
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, "s"))


def test_repairs_equal_search():
    rng = random.Random(1)
    for k in range(6000):
        n = rng.randint(0, 9) if k % 40 else rng.randint(30, 60)
        roles = "".join(rng.choices("sua-", (1, 5, 5, 1), k=n)) if k % 2 else "".join("ua"[(i + (rng.random() < 0.1)) % 2] for i in range(n))
        faults = "".join(rng.choices("-tbd", (8, 3, 1, 1), k=n))
        assert T.cheapest_repair(roles, faults) == direct(roles, faults), (roles, faults)


def test_long_conversation():
    cost, audit = T.cheapest_repair("ua" * 3000 + "u" + "ua" * 3000, "-" * 12001)
    assert cost == 3 and audit == "K" * 6001 + "I" + "K" * 6000


def test_columns_from_whole_conversations(spark):
    # invented turns, some damaged on purpose
    rows = [
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 2, "user", "What now"), (2, 2, "user", "What now"), (2, 5, "user", "Go on."),
        (3, None, None, None), (3, None, "tool", "Found it. \n"), (4, 7, "assistant", "\t "),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit(1))
    got = {r.conv_id: r for r in T.repaired_conversations(turns).withColumn("all", T.conversation_text()).collect()}
    assert got[1][1:8] == (0, 0, 0, 0, 0, 0, "KK") and got[1]["all"] == "user:Hi there.\nassistant:Hello!"
    assert got[2][1:8] == (3, 0, 1, 1, 2, 10, "KKDR")
    assert got[2]["all"] == "system:Be kind.\nuser:What now\nassistant:Go on."
    assert got[3][1:5] == (0, 1, 0, 0) and got[3].audit == "DD" and got[3]["all"] == ""
    assert got[4][1:8] == (0, 1, 0, 0, 0, 4, "D")
    assert T.repaired_conversations(turns.limit(0)).isEmpty()
