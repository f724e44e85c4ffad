"""Small edge-case versions of the standard tables. All names, corrupt files and malformed lines are synthetic."""

import math
import shutil
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.png_files import encode, random_pixels

NAN, INF = math.nan, math.inf
MAX_ID = 2**63 - 1


def day(offset):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def random_png(seed, height=9, width=7, channels=3):
    return encode(
        random_pixels(height, width, channels, seed), filters=(seed % 5, 4, 3)
    )


def image_files():
    return [
        ("intact/a.png", "bench", day(1), random_png(1)),
        ("intact/A copy of a.jpg", None, day(2), random_png(1)),
        ("intact/10 +[1],%20#.png", "Bench", day(50), random_png(2, 1, 1, 1)),
        ('intact/9 "quoted" ', "bench ", day(51), random_png(3, 30, 2, 4)),
        ("intact/\U0001f600", "", day(3), random_png(4, 16, 16)),
        ("intact/～", "", day(60), random_png(5, 20, 20, 1)),
        ("intact/cut off.png", "bench", day(4), random_png(6)[:-5]),
        ("intact/missing.png", None, day(61), None),
        ("cracked tile/empty.png", "bench", day(5), b""),
        ("cracked tile/text.png", "bench", day(6), b"no picture"),
        ("cracked tile/b.png", "bench", day(7), random_png(7, 12, 12)),
        ("cracked tile/line\nbreak.png", "bench", day(45), random_png(8)),
        ("cracked tile/z\\.png", "bench", day(70), random_png(9, 3, 40)),
        ("007/digits.png", None, day(8), random_png(10)),
        ("007/more digits.png", None, day(8), random_png(11)),
        ("null/a.png", None, day(71), random_png(12)),
        ("a=b%20: /c.png", "bench", day(72), random_png(13)),
        ("top.png", "bench", day(9), random_png(14)),
        ("intact/deep/c.png", None, day(10), random_png(15)),
        ("intact/.hidden.png", "bench", day(11), random_png(16)),
        ("_trash/d.png", "bench", day(12), None),
        ("/e.png", "bench", day(13), b""),
    ]


def image_uploads():
    duplicate_upload = (3, "intact/new.png", False, day(20), day(21), random_png(20))
    return [
        (1, "intact/a.png", False, day(1), day(20), random_png(21)),
        (2, "cracked tile/b.png", False, day(6), day(20), random_png(22)),
        duplicate_upload,
        (4, "intact/～", True, day(80), day(80), None),
        (5, "intact/unknown.png", True, day(80), day(81), None),
        (7, "intact/twice.png", False, day(81), day(82), random_png(23)),
        (6, "intact/twice.png", True, day(81), day(83), None),
        (8, "007/digits.png", False, day(83), day(84), random_png(24)[:40]),
        (9, "intact/～", False, day(61), day(85), random_png(25)),
        (10, "top.png", False, day(85), day(86), random_png(26)),
        (11, "new class/missing.png", False, day(85.999), day(87), None),
        (
            MAX_ID,
            "cracked tile/late.png",
            False,
            day(0),
            day(88),
            random_png(27, 5, 5, 4),
        ),
        duplicate_upload,
    ]


def decoded_images():
    def make_image(height, width, channels, missing_bytes=0):
        data = random_pixels(height, width, channels, height).tobytes()[missing_bytes:]
        return (
            "origin",
            height,
            width,
            channels,
            {1: 0, 3: 16, 4: 24}.get(channels),
            data,
        )

    return [
        (1, "wool", make_image(1, 1, 1)),
        (2, "Wool", make_image(16, 16, 3)),
        (3, None, make_image(20, 20, 4)),
        (4, "lã", make_image(45, 3, 3)),
        (5, "wool", make_image(4, 4, 2)),
        (6, "wool", make_image(4, 4, 3, missing_bytes=1)),
        (7, "wool", make_image(0, 4, 3)),
        (8, "wool", None),
        (9, "wool", ("origin", -1, -1, -1, -1, b"")),
        (10, "wool", ("origin", -1, -1, 1, 0, b"x")),
        (11, "wool", (None, 2**31 - 1, 2**31 - 1, 4, 24, b"x")),
        (12, "wool", (None, 2, None, 1, 0, None)),
    ]


def folder_entries():
    folders = ["empty", "Cat", "cat", "cat", "cat/inner", ".hidden", "_staging"]
    names = [
        "cat ",
        "café",
        "café",
        "a%20b",
        "a b",
        "a",
        "～",
        "\U0001f600",
        "_staging",
    ]
    files = [f"{name}/1.png" for name in names] + [
        "cat/.a",
        "cat/inner/a",
        "top",
        "/a",
        "cat//a",
        "cat/a\n",
    ]
    large_class = [
        (f"cat/{i}.png", False, None if i % 7 == 0 else i) for i in range(330)
    ]
    entries = [(path, True, None) for path in folders] + [
        (path, False, 2**40) for path in files
    ]
    return entries + large_class + large_class[:40] + [("unsized/a", False, None)]


def feature_vectors():
    rng, rows = np.random.default_rng(0), []
    for network, dim in (("edgenet", 12), ("grainnet", 24), ("unknown", 12)):
        rows += [
            (n, network, (0, 1, None, 2)[n % 4], [0.1, *rng.random(dim - 1)])
            for n in range(12)
        ]
        invalid_suffixes = ([], [NAN], [None], [INF], [-INF], [0.0, 0.0])
        rows += [
            (20 + n, network, 1, [0.1] * (dim - 1) + suffix)
            for n, suffix in enumerate(invalid_suffixes)
        ]
        rows += [
            (30, network, 0, None),
            (31, network, 0, []),
            (32, network, dim // 24, [0.1] * dim),
        ]
    return rows + rows[:3] + [(MAX_ID, "ridgenet", 1, [1e6] * 32)]


def experiments():
    fixed = (10.0, 10.0, 1.0)
    null_ranges = (None,) * 6
    classifiers = "linear_svc  logistic_regression Decision_Tree random_forest decision_tree linear_svc"
    ranges = (
        (30.0, 10.0, 4.0),
        (0.1, 0.1, 3.0),
        (1.0, 0.0, 2.9),
        (5.0, 7.0, 9.0),
        (7.5, 5.0, 8.0),
        (0.0, 0.3, 4.0),
    )
    invalid_ranges = (
        fixed,
        (0.1, NAN, 2.0),
        fixed,
        (5.0, 9.0, 0.9),
        fixed,
        (0.1, None, 1.0),
    )
    return [
        (1, day(1), "vgg16 VGG19 resnet50 vgg16", classifiers, 0, 0.8, 0.2, 3, *ranges),
        (
            2,
            day(44.999),
            " xception vgg16\tvgg19",
            classifiers,
            None,
            None,
            None,
            None,
            *invalid_ranges,
        ),
        (3, day(45), None, "decision_tree", 5, 3.0, 1.0, 2, *null_ranges),
        (4, day(60), "vgg19", None, 5, 3.0, 1.0, 2, *null_ranges),
        (
            5,
            day(70),
            "inception_v3",
            "random_forest",
            5,
            1.0,
            1.0,
            2,
            fixed,
            fixed,
            fixed,
            (1.0, 99.0, 50.0),
            fixed,
            fixed,
        ),
        (
            9,
            day(80),
            "vgg19",
            "random_forest",
            5,
            1.0,
            1.0,
            2,
            fixed,
            fixed,
            fixed,
            (1.0, 2.0, INF),
            fixed,
            fixed,
        ),
    ]


def scored_images():
    def make_row(run_id, image_id, label, p0, days_late=0):
        return (
            run_id,
            image_id,
            label,
            [p0, 7 - 7 * p0],
            [p0, 1 - p0],
            float(p0 < 0.5),
            day(image_id - days_late),
        )

    scores = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.3, 0.0, -0.0, 1.0]
    mixed_rows = [
        make_row(1, n, label, score)
        for n, (label, score) in enumerate(
            zip([0, 0, 1, 0, 1, 0, 1, 1, 1, 0, 1], scores)
        )
    ]
    return [
        *mixed_rows,
        *mixed_rows[:2],
        make_row(1, 20, None, 0.7, days_late=30),
        (1, 21, 0, None, None, None, day(21)),
        (1, 22, 1, [NAN, NAN], [NAN, NAN], NAN, day(22)),
        (1, 23, 1, [], [], 1.0, day(23)),
        (1, 24, 1, [1.0], [0.25], 1.0, day(23)),
        (1, 25, 0, [0.0, INF], [None, 0.5], 0.0, day(23)),
        *(make_row(2, n, 0, 0.6) for n in range(3)),
        *(make_row(3, n, 1, 0.6 + n / 10) for n in range(3)),
        *(
            (4, n, n % 2, [n - 2.0, 2.0 - n], None, float(n < 2), day(n))
            for n in range(5)
        ),
        *(
            (
                5,
                n,
                n % 3,
                [1.0, n, 2.0],
                [0.1 * n, 0.2, 0.8 - 0.1 * n],
                float(n // 3),
                day(n),
            )
            for n in range(8)
        ),
        make_row(MAX_ID, 1, None, 0.5),
    ]


def fold_predictions():
    def make_fold(run_id, candidate, fold, labels, scores):
        return [
            (run_id, candidate, fold, 10 * fold + n, *pair)
            for n, pair in enumerate(zip(labels, scores))
        ]

    baseline = ([0, 1, 0, 1, 2], [0.0, -0.0, 1.0, 2.0, 3.0])
    rows = [
        row
        for candidate in (3, 2, 40, 9999)
        for n in (0, 1)
        for row in make_fold(1, candidate, n, *baseline)
    ]
    return [
        *rows,
        *make_fold(1, 0, 0, [0, 1], [0.0, 1.0]),
        *make_fold(1, 0, 1, [None, 1, 0, 1], [0.0, NAN, None, INF]),
        *make_fold(2, 0, 0, [1, 1], [0.0, 1.0]) * 2,
        *make_fold(2, 0, 1, [0, 0], [0.0, 1.0]),
        *make_fold(3, 0, 0, *baseline),
        *make_fold(5, 49, 0, *baseline),
        *make_fold(5, -1, 1, *baseline),
        *make_fold(6, 0, 0, *baseline),
        *make_fold(9, 0, 0, [None], [1.0]),
    ]


def run_log_lines():
    base_header = (
        "C1N,C2N,ExecutionTime(sec),Accuracy,Precision,Recall,F1-measure,Aucpr,Auroc,TrainRatio,TestRatio,"
        "Featurizers,Classifiers"
    )
    svc_header = f"{base_header},linearSVC_maxIters,best_lSVC_maxIter,best_classifier,best_lSVC_regParam,best_featurizer"
    values = "0.5,0.5,0.5,0,0,0.8,0.2,\"['VGG16', 'VGG19']\",['linear_svc']"
    logs = [
        [
            f"5,5,1.5,0.9,{values}",
            base_header,
            "",
            None,
            f"5,5,2.5,0.9,{values}",
            f"5,5,2.5,0.9,{values}",
            "5,5,2",
        ],
        [
            base_header,
            svc_header,
            f"0,0,4,0.7,{values},[10. 20.],20,LinearSVC,1e-05,VGG19",
            f"0,0,4,0.7,{values}",
        ],
        [
            svc_header,
            f"0,0,8,nan,{values},[],12.5,LinearSVC,inf,VGG16",
            f"many,0,8,0.5,{values},[nan],x,,,",
        ],
        [
            base_header,
            f"5,5,9,0.1,{values[:32]}",
            "5,5,7,0.95,0,0,0,0,0,1,1,[],[]",
            f"99999999999,5,1,1,{values}",
            svc_header,
        ],
    ]
    return [
        (log_id, line_no, line)
        for log_id, lines in enumerate(logs)
        for line_no, line in enumerate(lines, 1)
    ][::-1]


def export_lines():
    header = "label,prediction"
    files = [
        (
            "run_VGG16_LinearSVC_with10images.csv",
            [header, "null,1.0", "null,1.0", header, '"a, b",0.0', None, ""],
        ),
        (
            "run_a_with1images.csv_with007images.csv",
            ["label,0.0", "Label,0.0", '"a, ', "a,1", "a,1.", "a,b,1.0"],
        ),
        (
            "Run_VGG16_LinearSVC_with10images.csv",
            ["0,0.00", "NA,1.0", " 0,1.0", "a,-1.0", "a,1.0 "],
        ),
        ("run_VGG16_LinearSVC_with10images.csv", ["a,2.0", "b,1.0"]),
        ("run_x_withimages.csv", ["～,1.0", "\U0001f600,1.0"]),
        ("headers only.csv", [header, header]),
    ]
    return [
        (export_id, file_name, line_no, line)
        for export_id, (file_name, lines) in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]


TABLE_BUILDERS = (
    image_files,
    image_uploads,
    decoded_images,
    folder_entries,
    feature_vectors,
    experiments,
    scored_images,
    fold_predictions,
    run_log_lines,
    export_lines,
)


def write_edge_case_tables(output_dir, like):
    """Write all tables to ``output_dir``, reusing the schemas, networks and models from the ``like`` directory."""
    for name in ("networks", "saved_models"):
        shutil.copyfile(like / f"{name}.parquet", output_dir / f"{name}.parquet")
    for builder in TABLE_BUILDERS:
        file_name = f"{builder.__name__}.parquet"
        schema = pq.read_schema(like / file_name)
        records = [dict(zip(schema.names, row, strict=True)) for row in builder()]
        pq.write_table(pa.Table.from_pylist(records, schema), output_dir / file_name)
