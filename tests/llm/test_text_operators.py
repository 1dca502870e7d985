"""Operators on training text against plain Python versions, on small made-up tables.

Every table has nulls, empty and repeated rows, ties, and extra columns whose
names the operators use themselves.
"""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.llm import bpe_tree, chat, language, mixing, nearest, passages, quality, sharding, simhash, token_files
from eddy.llm.components import components
from eddy.llm.tables import staged

VOWELS = {"en": ["the", "and", "ing", "wh", "th", "er"], "de": ["sch", "ein", "ung", "ch", "keit", "ü"], "fr": ["eau", "ou", "que", "è", "ment", "ai"], "es": ["ción", "os", "ll", "rr", "ado", "ñ"]}


def words(rng, n, lang="en"):
    """Invented words for the tests."""
    return ["".join(rng.choices(VOWELS[lang], k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng, out = random.Random(5), []
    for k in range(160):
        lang = rng.choice(sorted(VOWELS))
        text = "\n".join(" ".join(words(rng, rng.randint(3, 90), lang)) for _ in range(rng.randint(1, 4)))
        out.append((k, text, lang, f"src{k % 4}"))
    shared = " ".join(words(rng, 60))
    for k in (10, 20, 30):
        at = out[k][1].split(" ")
        out[k] = (k, " ".join([*at[:5], shared, *at[5:]]), *out[k][2:])
    out += [(200 + k, out[k][1], "en", "src1") for k in range(12)]
    out += [(300, None, "en", None), (301, "", None, "src0"), (302, "  \n\t ", "de", "src0"), (303, "12 34", "fr", "src2"), (None, "the end", "en", "src0")]
    return out + [out[0], out[-1], (304, "a " * 30_000 + "b", "en", "src3")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.select("*", *[F.lit(k).alias(c) for k, c in enumerate(["file", "row", "fp", "size", "score", "key"])])


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def found(frame, *columns):
    return sorted((tuple(-1 if x is None else x for x in r) for r in frame.select(*columns).collect()))


def test_components_match_a_union_of_sets(spark):
    rng = random.Random(2)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(k, k + 1) for k in range(500, 560)] + [(7, 7)]
    root = {x: x for link in links for x in link if link[0] != link[1]}
    for _ in range(len(root)):
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == root


def plain_fingerprint(text):
    from xxhash import xxh64_intdigest

    found_words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = max(1, len(found_words) - 2)
    hashes = [xxh64_intdigest(" ".join(found_words[k : k + 3]).encode(), 42) for k in range(n)] if found_words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, rows, empty):
    fps = [plain_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        before = list(group)
        for i, a in enumerate(fps):
            group[i] = min(group[j] for j, b in enumerate(fps) if (a ^ b).bit_count() <= 3)
        if group == before:
            break
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None) if any(rows[i][0] is not None for i in range(len(rows)) if group[i] == g) else -1 for g in set(group)}
    want = sorted((-1 if r[0] is None else r[0], fp, least[g]) for r, fp, g in zip(rows, fps, group))
    got = simhash.simhash_groups(docs).select("doc_id", "fp", F.col("first.doc_id").alias("first"))
    assert sorted((a, b % (1 << 64), c) for a, b, c in found(got, "*")) == want
    assert simhash.simhash_groups(empty).count() == 0
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    # Fingerprints around one centre, compared in blocks of a few.
    monkeypatch.setattr(simhash, "CELL_BLOCK", 16)
    rng = random.Random(3)
    fps = {0x0123456789ABCDEF ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(300)}
    signed = sorted(np.array(sorted(fps), np.uint64).view(np.int64).tolist())
    root = {x: x for x in signed}
    near = {a: [b for b in signed if 0 < ((a ^ b) % (1 << 64)).bit_count() <= 3] for a in signed}
    for _ in signed:
        before = dict(root)
        for a in signed:
            root[a] = min([root[a], *(root[b] for b in near[a])])
        if root == before:
            break
    got = simhash.linked_fingerprints(spark.createDataFrame([(x,) for x in signed], "fp long"))
    assert {r.fp: r.root for r in got.collect()} == {a: r for a, r in root.items() if near[a]}


def test_language_of_held_out_texts(docs, rows, empty):
    model = language.fit(docs.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in language.identify(docs, model, ["doc_id", "score"], ("lang_pred", "sure")).collect()}
    held = [r for r in rows if r[0] is not None and r[0] % 4 == 2 and r[0] < 160]
    assert np.mean([got[r[0]].lang_pred == r[2] for r in held]) > 0.95
    assert {got[k].lang_pred for k in (300, 301, 302, 303)} == {"und"} and got[300].sure == 0
    assert all(0 <= r.sure <= 1 for r in got.values())
    assert language.fit(empty) is None
    assert {r.lang_pred for r in language.identify(docs, None, ["doc_id"]).collect()} == {"und"}
    kept = language.documents_in_a_language(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()}.isdisjoint({300, 301, 302, 303})


def test_texts_in_no_learned_language_go(spark, docs, rows):
    # Made up for the test: random digits and letters, code, and a language that was not learned.
    rng = random.Random(4)
    junk = [
        " ".join(f"{rng.getrandbits(128):032x}" for _ in range(30)),
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=1500)),
        "for (int i = 0; i < n; i++) { sum += x[i] * y[i]; if (sum > max) max = sum; }\n" * 9,
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. " * 4,
    ]
    more = spark.createDataFrame([(1000 + k, t, None, "src0") for k, t in enumerate(junk)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in language.documents_in_a_language(docs.select(*more.columns).unionByName(more)).collect()}
    assert kept.isdisjoint(range(1000, 1004)) and set(range(160)) <= kept


def test_quality_measures_and_recurring_lines(docs, rows, empty):
    def measured(text):
        split = lambda s: re.findall(r"[^\x20\x09-\x0D]+", s)
        w, seen, twice = split(text or ""), set(), 0
        times = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + j for i in range(len(w) - 2) if times[tuple(w[i : i + 3])] > 1 for j in range(3)}
        for line in (text or "").split("\n"):
            if split(line):
                twice += line in seen
                seen.add(line)
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), twice, len(covered)

    got = quality.quality_rules(docs)
    assert found(got, "doc_id", *quality.MEASURES) == sorted((-1 if r[0] is None else r[0], *measured(r[1])) for r in rows)
    assert quality.quality_rules(empty).count() == 0
    # At a limit of one document, copies on one host have no line of their own.
    strict = {r.doc_id: r for r in quality.quality_rules(docs, line_documents=1, line_share=0).collect()}
    assert strict[201].removed_words == strict[201].n_words and strict[1].removed_words == strict[1].n_words
    assert strict[2].removed_words == 0 and not strict[201].kept


def test_recurring_lines_are_removed_from_texts(spark):
    rng, table = random.Random(3), []
    # Invented page furniture; the host "small" has too few documents for a limit of its own.
    furniture = ["Read  more: page {}", "ÜBER uns und mehr", "a b"]
    for k in range(300):
        lines = [" ".join(words(rng, rng.randint(0, 40))) for _ in range(rng.randint(1, 6))]
        for x in furniture:
            for _ in range(rng.choice([0, 0, 1, 2])):
                lines.insert(rng.randint(0, len(lines)), x.format(k))
        table.append((k, "\n".join(lines) + rng.choice(["", "\n", "\n\n"]), "small" if k % 50 == 0 else "large", 0))
    table += [(400, None, "large", 0), (401, "", "large", 0), table[7]]

    folded = lambda line: " ".join(re.sub("[0-9]", "0", re.sub("[A-Z]", lambda m: m[0].lower(), line)).split())
    hosts, held = collections.Counter(r[2] for r in table), collections.Counter()
    for _, text, host, _ in table:
        held.update({(host, folded(x)) for x in (text or "").split("\n") if x.split()})
    want = []
    for k, text, host, _ in table:
        left = "".join(x for x in re.findall(r"[^\n]*\n|[^\n]+", text or "") if not x.split() or not (held[host, folded(x)] > max(20, 0.1 * hosts[host])))
        n, m = len((text or "").split()), len(left.split())
        if n >= 50 and m >= 50 and 2 * m >= n:
            want.append((k, left, len(left)))
    frame = spark.createDataFrame(table, "doc_id long, text string, source string, n_chars int")
    got = quality.clean_documents(frame, line_share=0.1)
    kept = {r.doc_id for r in quality.quality_rules(frame, line_share=0.1).where("not base_failed").collect()}
    assert got.columns == frame.columns
    assert found(got, "doc_id", "text", "n_chars") == sorted(x for x in want if x[0] in kept)
    assert len(want) > 50 and any(left != table[k][1] for k, left, _ in want)


def ranks():
    with open(bpe_tree.ranks_file(), "rb") as file:
        return bpe_tree.encoding(file.read())


def test_tree_encoding_equals_encoding_in_one_piece(docs, rows, empty):
    bpe, rng = ranks(), random.Random(1)
    parts = ["a", " ", "  ", "\n", "the", " of", "é", "漢", "23", "'s", "'re", "!", "\t", "　", "\x1c", "\x85", "😀", "'"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        assert bpe_tree.encode(text, bpe, rng.randint(1, 9)) == bpe.encode_ordinary(text)
    digest = lambda x: hashlib.sha256(x).hexdigest()
    want = sorted((-1 if r[0] is None else r[0], digest(np.array(bpe.encode_ordinary(r[1] or ""), "<u4").tobytes()), digest((r[1] or "").encode())) for r in rows)
    assert found(bpe_tree.encode_documents(docs, bpe_tree.ranks_file()), "doc_id", "ids_sha256", "decoded_sha256") == want
    assert bpe_tree.encode_documents(empty, bpe_tree.ranks_file()).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 300, 5000])
def test_code_words_are_short_and_decode(n):
    rng = random.Random(n)
    counts = np.array([int(rng.paretovariate(0.3)) % 10**9 + 1 for _ in range(n)])
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.MOST_BITS and (0.5 ** lengths.astype(float)).sum() <= 1
    code, lookup = token_files.canonical_code(lengths)
    ids = np.array(rng.choices(range(n), counts.tolist(), k=3000))
    payload, checkpoints = token_files.pack(ids, code, lengths)
    assert (token_files.unpack(payload, checkpoints, len(ids), lookup) == ids).all()


def test_token_files_give_back_all_ids(spark, docs, rows, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        tokenizer = token_files.tokenizer(file.read())
    ids = [(-1 if r[0] is None else r[0], np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4")) for r in rows]
    token_files.write_token_files(docs, path, 2, f"{tmp_path}/some")
    got = sorted(token_files.read_token_files(spark, f"{tmp_path}/some").collect(), key=lambda r: r.start)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted((k, len(x), zlib.crc32(x)) for k, x in ids)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)
    token_files.write_token_files(empty, path, 2, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_mix_meets_targets(spark, docs, rows, empty):
    got = found(mixing.mix_sources(docs, block_rows=20), "doc_id", "size", "target", "copies")
    assert len(got) == len(rows) and all(0 <= r[3] <= 3 for r in got)
    assert got == found(mixing.mix_sources(docs, block_rows=20), "doc_id", "size", "target", "copies")
    assert mixing.mix_sources(empty).count() == 0 and mixing.mixed(docs).columns == docs.columns
    rng = random.Random(9)
    many = spark.createDataFrame([(k, "a " * int(20 * rng.paretovariate(1.5)), f"s{k % 3}") for k in range(3000)], "doc_id long, text string, source string")
    taken = mixing.mix_sources(many, block_rows=200).groupBy("target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert len(taken) == 3 and all(abs(r.taken - r.target) < 0.01 * r.target for r in taken)


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 0), ("c", 290)], "source string, source_size long")
    got = {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()}
    # b would get twice and c three times as much as a; b stops at 30.
    assert got == {"a": 92.5, "b": 30.0, "c": 277.5, None: 0.0}


def test_shards_are_even_and_keep_copies_together(docs, rows, empty):
    got = sharding.balanced_shards(docs, 5).collect()
    assert len(got) == len(rows)
    slots, groups = collections.defaultdict(list), collections.defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        groups[r.text_crc32, r["size"]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in groups.values()) <= 1
    assert sharding.balanced_shards(empty, 5).count() == 0


@pytest.mark.parametrize("copies", [5, 60])
def test_shards_are_equal_where_all_texts_have_copies(spark, copies):
    rng = random.Random(copies)
    texts = [" ".join(words(rng, rng.randint(5, 60))) for _ in range(6000 // copies)]
    table = [(k, texts[k % len(texts)]) for k in range(6000)] + [(k, "one third") for k in range(6000, 9000)]
    got = sharding.balanced_shards(spark.createDataFrame(table, "doc_id long, text string"), 24).collect()
    load, groups = collections.Counter(), collections.defaultdict(set)
    for r in got:
        load[r.shard] += r["size"]
        groups[table[r.doc_id][1]].add(r.shard)
    mean, longest = sum(load.values()) / 24, max(r["size"] for r in got)
    assert len(got) == 9000 and len(load) == 24 and max(abs(x - mean) for x in load.values()) <= max(longest, 0.01 * mean)
    apart = sum(len(s) > 1 for s in groups.values())
    assert apart < max(0.05 * len(texts), 25)


def test_room_on_a_shard_counts_what_leaves_it():
    # Two full shards can swap equal amounts; a third one that nothing leaves takes nothing.
    assert sharding.quotas({(0, 1): 10, (1, 0): 10}, [50, 50], [50, 50]) == [1, 1]
    assert sharding.quotas({(0, 2): 10, (1, 0): 5}, [50, 50, 50], [50, 50, 50])[2] == 0


@pytest.mark.parametrize("block, part", [(nearest.BLOCK_ROWS, nearest.PART_ROWS), (200, 4)])
def test_best_matches_equal_all_scores(spark, monkeypatch, block, part):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", block)
    monkeypatch.setattr(nearest, "PART_ROWS", part)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 10, (700, 8))
    vectors[50:60] = vectors[0]
    table = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (900, [3]), (None, [1] * 8)]
    got = nearest.best_matches(spark.createDataFrame(table, "vec_id long, v array<long>"), F.col("vec_id") % 50 == 0)
    ids, full = np.array([k for k, _ in table[:-1]]), np.array([v + [0] * (8 - len(v)) for _, v in table[:-1]])
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = full @ full[q]
        best = [x for x in np.lexsort((ids, -scores)) if x != q][:5]
        want += [(ids[q], k + 1, ids[x], scores[x]) for k, x in enumerate(best)]
    assert found(got, "query_id", "rank", "vec_id", "score") == sorted(want)


def test_reading_stops_where_no_other_can_qualify():
    rng = np.random.default_rng(2)
    rows = rng.integers(-3, 4, (4000, 6))
    rows[100:120] += rng.integers(500, 900, (20, 6))
    queries = rng.integers(1, 9, (30, 6))
    depths = []
    for i, places, scores, depth in nearest.top_scores(queries, np.full(30, -1), rows, np.arange(4000), 5):
        full = rows @ queries[i]
        assert sorted(scores)[-5:] == sorted(full)[-5:] and (full[places] == scores).all()
        depths.append(depth)
    assert depths == [125] * 30

    low, high = nearest.bounds(queries.astype(float), rows.astype(float), np.sort(rows, axis=0).astype(float), 700)
    assert (low <= queries @ rows.T).all() and (high >= queries @ rows.T).all()


def test_only_the_longest_snapshots_are_rendered(spark):
    # Invented turns: 1 begins 2, 3 equals 2, 4 differs in its second turn, 5 has a mark in its text.
    turns = {1: "ab", 2: "abc", 3: "abc", 4: "ax", 5: ["<|im_end|>"], 6: [None], None: "ab"}
    table = [(c, k, "user" if k % 2 == 0 else None, t, 0) for c, said in turns.items() for k, t in enumerate(said)]
    kept = chat.maximal_conversations(spark.createDataFrame(table, "conv_id long, turn long, role string, text string, part int"))
    got = {r.conv_id: r for r in chat.render(kept).collect()}
    assert sorted(got) == [2, 4, 5, 6] and got[2].copies == 2 and got[2].n_turns == 3
    assert got[2].text == "<|im_start|>user\na<|im_end|>\n<|im_start|>\nb<|im_end|>\n<|im_start|>user\nc<|im_end|>\n"
    assert got[5].text.count("<|im_end|>") == 1
    assert chat.render(chat.maximal_conversations(kept.limit(0).select("conv_id", F.col("place").alias("turn"), "role", "text"))).count() == 0


def test_maximal_conversations_equal_a_comparison_of_all_pairs(spark):
    # Invented conversations of short turns, many of which begin others or equal them.
    rng = random.Random(11)
    said = {k: tuple((rng.choice(["user", "assistant"]) if rng.random() < 0.1 else ["user", "assistant"][j % 2], rng.choice("ab")) for j in range(rng.randint(1, 7))) for k in range(400)}
    table = [(c, j, role, text) for c, turns in said.items() for j, (role, text) in enumerate(turns)]
    rng.shuffle(table)
    kept = chat.maximal_conversations(spark.createDataFrame(table, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.render(kept).collect()}
    longest = {t for t in said.values() if not any(len(o) > len(t) and o[: len(t)] == t for o in said.values())}
    assert {said[c] for c in got} == longest and len(got) == len(longest)
    assert all(r.copies == sum(t == said[c] for t in said.values()) and c == min(k for k, t in said.items() if t == said[c]) for c, r in got.items())


def test_similar_paragraphs_equal_a_comparison_of_all_pairs(spark):
    rng, table = random.Random(21), []
    for _ in range(60):
        base = words(rng, rng.randint(30, 90))
        for _ in range(rng.randint(1, 4)):
            own = list(base)
            for at in rng.sample(range(len(own)), rng.choice([0, 1, 1, 2])):
                own[at] = f"changed{rng.random()}"
            table.append((len(table), " ".join(own)))
    sets = {k: {tuple(x[i : i + 5]) for i in range(len(x) - 4)} for k, x in ((k, t.split()) for k, t in table)}
    root = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    sizes = collections.Counter(root.values())
    got = passages.repeated_passages(spark.createDataFrame(table, "doc_id long, text string"))
    whole = {r.doc_id: r.first_doc_id for r in got.collect() if r.start == 0 and r.stop == len(table[r.doc_id][1].encode())}
    want = {k: r for k, r in root.items() if sizes[r] > 1}
    assert len(want) > 50 and {k: whole.get(k) for k in want} == want


def test_shared_passages_are_found_and_cut_once(docs, rows, empty):
    windows = collections.defaultdict(set)
    for k, r in enumerate(rows):
        own = (r[1] or "").split()
        for j in range(len(own) - 50):
            windows[tuple(own[j : j + 51])].add(k)
    true = {rows[k][0] for held in windows.values() if len(held) > 1 for k in held}
    got = passages.repeated_passages(docs).collect()
    assert {10, 20, 30} <= true <= {r.doc_id for r in got}
    cut = passages.without_repeats(docs)
    left = {r.doc_id: r.text for r in cut.collect()}
    assert cut.columns == docs.columns and left[10] == rows[10][1] and len(left[20]) < len(rows[20][1])
    assert left[2] == rows[2][1] and passages.repeated_passages(empty).count() == 0


def test_frequent_pieces_give_the_same_passages(docs, monkeypatch):
    columns = ["file", "row", "start", "stop", "kind", "first_doc_id", "removed"]
    docs = staged(docs.select("doc_id", "text"), "documents")
    usual = found(passages.repeated_passages(docs), *columns)
    monkeypatch.setattr(passages, "FREQUENT", 2)
    assert usual and found(passages.repeated_passages(docs), *columns) == usual


def test_similar_paragraphs_need_the_exact_similarity(spark):
    rng = random.Random(8)
    base = words(rng, 120)
    near, far = [*base[:60], "changed", *base[61:]], [*base[:30], "x", *base[31:60], "y", *base[61:90], "z", *base[91:]]
    table = [(k, " ".join(x)) for k, x in enumerate([base, near, far, words(rng, 120)])]
    got = passages.repeated_passages(spark.createDataFrame(table, "doc_id long, text string")).where("kind = 'similar'").collect()
    assert {r.doc_id for r in got} == {0, 1}


def test_chunks_have_the_ids_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        encoder = token_files.ChunkEncoder(file.read())
    # Made-up texts of parts at which split patterns go one way or the other.
    parts = [" ", " ", "\n", "\t", "\r", "a", "B", "s", "ll", "'s", "'re", "'", "$", ".", "1", "é", "à", "ß", "ة", "٣", "。", "😀", "\0", "_", "x" * 70]
    parts += ["\x1c", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u202f", "\u205f", "\u3000", "<|endoftext|>"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(4000)]
    want = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [x.tolist() for x in encoder.encode(texts)] == [x.ids for x in want]

    known = len(encoder.known)
    list(encoder.encode(["zorb", "zorb. zorb, zorb! zorb; zorb: zorb? zorb) zorb5"]))
    assert len(encoder.known) <= known + 12  # the word alone, after a space, and the signs


def test_rare_pieces_are_not_joined_with_frequent_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", 20)
    places = [(k % 90, 7) for k in range(400)] + [(k, 100 + k // 2) for k in range(300)] + [(5, 99), (5, 99)]
    spark.createDataFrame(places, "nr long, piece long").write.parquet(f"{tmp_path}/pieces")
    pieces = spark.read.parquet(f"{tmp_path}/pieces")
    assert 7 in passages.frequent_pieces(pieces)
    shared = passages.shared_pieces(pieces, F.col("nr"))
    assert "LeftAnti" not in shared._jdf.queryExecution().optimizedPlan().toString()
    least = {x: min(n for n, y in places if y == x) for _, x in places}
    assert found(shared, "nr", "piece", "first") == sorted((n, x, least[x]) for n, x in places if x != 99)


def test_a_passage_beside_an_older_one_stays_once(spark):
    rng = random.Random(12)
    x, y, *own = (words(rng, 60) for _ in range(8))
    table = [(0, [*own[0], *y, *own[1]]), (1, [*own[2], *x, *y, *own[3]]), (2, [*own[4], *x, *y, *own[5]])]
    frame = spark.createDataFrame([(k, " ".join(t)) for k, t in table], "doc_id long, text string")
    left = {r.doc_id: r.text for r in passages.without_repeats(frame).collect()}
    middle = lambda t: " ".join(t[20:40])
    assert [k for k in left if middle(x) in left[k]] == [1] and [k for k in left if middle(y) in left[k]] == [0]


@pytest.mark.parametrize("size", [5, 9, 22])
def test_equal_paragraphs_between_other_text_stay_once(spark, size):
    rng = random.Random(size)
    line = " ".join(words(rng, size))
    around = [" ".join(words(rng, 40)) for _ in range(6)]
    table = [(k, f"{around[2 * k]}\n{line}\n{around[2 * k + 1]}") for k in range(3)]
    frame = spark.createDataFrame(table, "doc_id long, text string")
    left = {r.doc_id: r.text for r in passages.without_repeats(frame).collect()}
    assert left == {k: t if k == 0 else t.replace(line, "") for k, t in table}


def test_passages_inside_paragraphs_are_cut_to_the_word(spark):
    rng, table, want = random.Random(6), [], {}
    for k in range(40):
        shared = words(rng, rng.choice([23, 24, 30, 51]))
        for copy in range(2):
            before, after = [f"{k}a{copy}", *words(rng, 90)], words(rng, 90)
            before[-1], after[0] = f"{k}b{copy}", f"{k}c{copy}"
            table.append((100 * copy + k, " ".join([*before, *shared, *after])))
            want[100 * copy + k] = [*before, *(shared if copy == 0 or len(shared) < 24 else []), *after]
    left = passages.without_repeats(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text.split() for r in left} == want


def test_a_text_keeps_nothing_for_others_in_a_line_it_loses(spark):
    rng = random.Random(7)
    base, end, own = words(rng, 200), words(rng, 30), [words(rng, 60) for _ in range(2)]
    # The second text's line is similar to the first's and goes, with an end that only the third also has.
    table = [(0, " ".join(base)), (1, " ".join([*base, *end])), (2, " ".join([*own[0], *end, *own[1]]))]
    left = {r.doc_id: r.text for r in passages.without_repeats(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert left == {0: table[0][1], 2: table[2][1]}
