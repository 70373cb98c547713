"""Small synthetic input tables with many nulls, duplicates, ties and malformed lines."""

from __future__ import annotations

import json
import random

from tests.support import timestamp_at

TOKENS = [
    *[
        "#a",
        "#A",
        "#a,",
        "#b",
        "#c",
        "#",
        "a#b",
        "#café",
        "#café",
        "#\U0001f600",
        "#～",
        "#http",
    ],
    *[
        "http://x.example/1",
        "(https://WWW.X.example.:80/2)",
        "HTTP://y.example",
        "httpd",
        "http://",
        "ab #c",
    ],
    *[
        "@Ann",
        "@ann!",
        "@",
        "x@bob",
        "bad",
        "bad",
        "Bad",
        "bad!",
        "awful",
        "very",
        "VERY-bad",
        "fine",
        "grim",
        "ж",
    ],
]
SEPARATORS = [" ", " ", " ", "  ", "\t", "\n", "\x0b", "\f", "\r\n"]
USER_IDS = [str(number) for number in range(1, 25)]
SCREEN_NAMES = [
    "quillon_fern",
    "ann",
    "Ann",
    " padded ",
    'quo"te, \\ and\nbreak\r',
    "ж",
    "",
    None,
]

MALFORMED_FEED_LINES = [
    "",
    " \t",
    "not json",
    '"a string"',
    '[{"data":{"id":"70","text":"#a"}}]',
    '{"data":null}',
    '{"data":"#a"}',
    '{"data":[{"id":"71","text":"#a"}]}',
    '{"data":{}}',
    '{"errors":[{"title":"see http://x.example #a","codes":[1,2.5,-3e2,[null,true]],"n 1:":"\\"2\\":"}]}',
    '{"data":{"id":"72","text":"#a bad"}',
    '{"data":{"id":"73","text":"#a bad',
    '{"data":{"id":"74","text":"#a"}}{"data":{"id":"75","text":"#a"}}',
    '{"data":{"id":"76","text":"#a"}} trailing',
    "{'data':{'id':'77','text':'#a'}}",
    ' {"data":{"text":"#a\\u0020bad","public_metrics":7,"created_at":17}} ',
]
MALFORMED_USER_LINES = [
    "id,screenName,tags,followersCount,friendsCount,lang,lastSeen,postId,friends",
    "",
    "junk",
    "3,short,[],1,1,en,5",
    ',nobody,[],1,1,en,5,9,[ "1" ]',
    '4,unclosed,[ "#a",1,1,en,5,9,1,2',
    '5, padded , [ "#a", "#b" ] , 7 , 8 , en , 9 , 9 , [ "1" , "+2", "", "1"',
    "6,no_list,,99999999999,1.5,,x,9",
    "7,empty_field,[],-1,n/a,en,9,9, ",
    "8,unquoted,[],1,1,en,9,9,1,2,,8",
]
WORD_LINES = [
    "1,bad",
    "2,bad",
    'x,"grim"',
    "",
    " ",
    "4,",
    "5",
    '6,"very, bad"',
    "7,fine,extra",
    "8, awful",
    ",#b",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_text():
        return maybe_null(
            "".join(
                rng.choice(SEPARATORS) + token
                for token in rng.choices(TOKENS, k=rng.randrange(7))
            )
        )

    def random_minute():
        """Return a multiple of ten minutes, so many timestamps fall exactly on a boundary. The range spans midnight."""
        return 1_200 + 10 * rng.randrange(50)

    def random_post_id():
        return str(rng.randrange(150))

    def random_friends():
        return rng.choices(
            [*USER_IDS[:10], *USER_IDS, "ghost"], k=rng.choice([0, 2, 6, 12, 16])
        )

    posts = []
    for _ in range(500):
        received_minute = random_minute()
        created_at = timestamp_at(
            received_minute - rng.choice([0, 0, 0, 10, 20, 70, 1_500, -300])
        )
        posts.append(
            {
                "post_id": maybe_null(random_post_id()),
                "author_id": maybe_null(rng.choice([*USER_IDS, "ghost"])),
                "text": random_text(),
                "created_at": maybe_null(created_at),
                "like_count": maybe_null(rng.randrange(-1, 6)),
                "received_at": timestamp_at(received_minute),
            }
        )
    raw_timestamps = [
        "2024-03-04T20:00:00.123456Z",
        "2024-03-05T01:00:00+05:30",
        "2024-03-04 20:00:00",
        "unknown",
        None,
    ]
    feed_lines = [
        json.dumps(
            {
                "data": {
                    "id": maybe_null(random_post_id()),
                    "author_id": maybe_null(rng.choice(USER_IDS)),
                    "text": random_text(),
                    "created_at": rng.choice(raw_timestamps),
                    "public_metrics": {
                        "like_count": rng.choice([0, 1, 5, 9, "7", 2.5, 2**63, None])
                    },
                }
            }
        )
        for _ in range(150)
    ]
    accounts = [
        {
            "user_id": rng.choice(USER_IDS),
            "screen_name": rng.choice(SCREEN_NAMES),
            "tags": maybe_null(
                rng.choices(["#a", "#A", "#b", "", None], k=rng.randrange(4))
            ),
            "followers_count": maybe_null(rng.randrange(3)),
            "friends_count": maybe_null(1),
            "lang": rng.choice(["en", "EN", "fr", "", None]),
            "last_seen": maybe_null(rng.randrange(3)),
            "friends": maybe_null(random_friends() + rng.choice([[], [None], [""]])),
        }
        for _ in range(36)
    ]
    accounts.append(
        {
            "user_id": "90",
            "screen_name": "newcomer",
            "tags": ["#a", "#b"],
            "friends": ["1", "90"],
        }
    )
    user_lines = [
        f'{rng.choice([*USER_IDS, "50"])},{rng.choice(["quillon_fern", "a", "b", "c", "d", ""])},[ "#a", "#b" ],'
        f"{rng.randrange(3)},1,en,{rng.choice([0, 1, 2, ''])},9,{json.dumps(random_friends())}"
        for _ in range(30)
    ]
    return {
        "posts": posts + posts[:40],
        "feed_lines": [
            {
                "line_id": line_id,
                "capture_id": line_id % 3,
                "received_at": timestamp_at(random_minute()),
                "line": line,
            }
            for line_id, line in enumerate(
                feed_lines + MALFORMED_FEED_LINES + feed_lines[:15]
            )
        ],
        "like_readings": [
            {
                "post_id": random_post_id(),
                "read_at": timestamp_at(random_minute()),
                "like_count": maybe_null(rng.randrange(9)),
            }
            for _ in range(400)
        ],
        "post_labels": [
            {"post_id": random_post_id(), "is_negative": maybe_null(rng.random() < 0.4)}
            for _ in range(200)
        ],
        "accounts": accounts + accounts[:4],
        "user_lines": [
            {"line_id": line_id, "line": line}
            for line_id, line in enumerate(
                user_lines + MALFORMED_USER_LINES + user_lines[:3]
            )
        ],
        "name_requests": [
            {
                "request_id": request_id,
                "requested_at": timestamp_at(request_id),
                "screen_name": name,
            }
            for request_id, name in enumerate(
                [*SCREEN_NAMES, "unknown", "ann ", *SCREEN_NAMES]
            )
        ],
        "lexicon": [
            {"word_id": 1, "word": word}
            for word in ["bad", "bad", "awful", "very bad", " fine", "#http", "", None]
        ],
        "lexicon_lines": [
            {"line_id": line_id, "line": line}
            for line_id, line in enumerate(WORD_LINES)
        ],
    }
