from collections import defaultdict

from hustings.operators.cascades import repost_cascades


def brute_force(rows):
    posts = {}
    for post_id, name, text in rows:
        posts[post_id] = min(posts.get(post_id, (text, name)), (text, name))
    source = {}
    for post_id, (text, _) in posts.items():
        fits = [other for other, (t, name) in posts.items()
                if text.startswith("RT @") and text[4:4 + len(name)].lower() == name.lower() and text[4 + len(name):] == ": " + t]
        if fits:
            source[post_id] = min(fits)
    found = defaultdict(list)
    for post_id in source:
        steps, top = 0, post_id
        while top in source:
            steps, top = steps + 1, source[top]
        found[top].append((steps, posts[post_id][1].lower()))
    return {(top, posts[top][1], len(r), max(r)[0], len({name for _, name in r})) for top, r in found.items()}


def test_cascades_follow_reposts_to_their_origin(spark):
    # posts made up for this test: a chain of six, copies, names in another case, a name with a colon
    rows = [("10", "Ann", "Vote today"), ("9", "ann", "Vote today"), ("11", "Ann", "vote today"), ("12", "a: b", "x"),
            ("13", "Cid", "RT @a: b: x"), ("14", "Cid", "RT @nobody: gone"), ("15", "Dot", "RT @CID: RT @nobody: gone"),
            ("16", "Eve", ""), ("17", "Eve", "RT @eve: "), ("17", "Zed", "RT @eve: "), ("18", "Fay", "RT @Ann:Vote today")]
    text, name = "Vote today", "ANN"
    for i in range(6):
        text, name = f"RT @{name}: {text}", f"User{i}"
        rows += [(str(100 + i), name, text), (str(200 + i), name, text)]
    got = repost_cascades(spark.createDataFrame(rows, "id string, username string, text string"))
    assert {tuple(r) for r in got.collect()} == brute_force(rows)
    assert got.count() == len(brute_force(rows))


def test_no_posts_give_no_cascades(spark):
    assert repost_cascades(spark.createDataFrame([], "id string, username string, text string")).count() == 0
