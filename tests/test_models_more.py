"""More jobs against plain-Python computations over the collected tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import models
from boxframe.operators import evaluation as ev
from boxframe.plans import evaluate, export, images
from boxframe.operators.yolo import indexed_boxes
from boxframe.plans.common import annotations, enriched
from boxframe.sources.tables import read_table
from folders import data_dir


def test_label_text_and_pending_equal_python(spark):
    d = data_dir("odd")
    ann = [r.asDict() for r in annotations(spark, d).collect()]
    vocab = sorted({r["category"] for r in ann if r["split"] == "train" and r["category"] is not None})
    index = {c: i for i, c in enumerate(vocab)}
    want = {}
    for r in sorted(ann, key=lambda r: (r["entry_id"], -1 if r["obj_pos"] is None else r["obj_pos"])):
        corners = (r["bbox_x1"], r["bbox_y1"], r["bbox_x2"], r["bbox_y2"])
        if r["category"] not in index or None in corners:
            continue
        x1, y1, x2, y2 = corners
        want.setdefault((r["split"], r["image_id"]), []).append(
            [float(index[r["category"]]), (x1 + x2) / 2 / 1280, (y1 + y2) / 2 / 720, (x2 - x1) / 1280, (y2 - y1) / 720])
    got = {}
    for r in export.yolo_label_text(spark, d).collect():
        lines = [[float(v) for v in line.split(" ")] for line in r["text"].split("\n")]
        assert r["line_count"] == len(lines)
        got[(r["split"], r["image_id"])] = lines
    assert set(got) == set(want)
    for k in want:
        for a, b in zip(got[k], want[k]):
            assert a == pytest.approx(b, rel=1e-15, abs=1e-18), k
    existing = {r["path"] for r in read_table(spark, d, "yolo_label_files").collect()}
    pending = {(s, i) for (s, i) in want
               if f"/data/roadcam/images/all/{s}/{i}".replace("images", "labels").replace(".jpg", ".txt") not in existing}
    assert {(r["split"], r["image_id"]) for r in export.pending_label_files(spark, d).collect()} == pending


def _greedy_inputs(spark, d):
    preds = evaluate.predictions(spark, d, "val_best").valid
    truth = ev.truth_boxes(annotations(spark, d), "val")
    p_rows = [(r["image_id"], r["line_no"], r["category"], r["pred_conf"],
               (r["bbox_x1"], r["bbox_y1"], r["bbox_x2"], r["bbox_y2"])) for r in preds.collect()]
    t_rows = [(r["image_id"], r["entry_id"], r["obj_pos"], r["category"],
               (r["bbox_x1"], r["bbox_y1"], r["bbox_x2"], r["bbox_y2"])) for r in truth.collect()]
    return p_rows, t_rows


def test_confusion_matrix_equals_model(spark):
    d = data_dir("odd")
    p_rows, t_rows = _greedy_inputs(spark, d)
    t_rows = [r for r in t_rows if r[3] is not None]
    match = models.match_greedy(p_rows, t_rows, 0.5, by_class=False)
    truth_cat = {(r[1], r[2]): r[3] for r in t_rows}
    want = {}
    for image_id, line_no, category, _, _ in p_rows:
        box = match[(image_id, line_no)]
        key = (truth_cat[box] if box else "background", category)
        want[key] = want.get(key, 0) + 1
    taken = {v for v in match.values() if v}
    predicted_images = {p[0] for p in p_rows}
    for image_id, eid, opos, category, _ in t_rows:
        if image_id in predicted_images and (eid, opos) not in taken:
            want[(category, "background")] = want.get((category, "background"), 0) + 1
    got = {(r["true_class"], r["predicted_class"]): r["count"] for r in evaluate.confusion_matrix(spark, d).collect()}
    assert got == want


def test_classification_report_equals_model(spark):
    d = data_dir("odd")
    p_rows, t_rows = _greedy_inputs(spark, d)
    match = models.match_greedy(p_rows, t_rows, 0.5)
    support = {}
    for r in t_rows:
        if r[3] is not None:
            support[r[3]] = support.get(r[3], 0) + 1
    top = sorted(support, key=lambda c: (-support[c], c))[:10]
    rows = {}
    for c in top:
        tp = sum(1 for p in p_rows if p[2] == c and match[(p[0], p[1])])
        fp = sum(1 for p in p_rows if p[2] == c and not match[(p[0], p[1])])
        fn = support[c] - tp
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        rows[c] = (prec, rec, f1, support[c], tp, fp, fn)
    got = {r["category"]: r for r in evaluate.classification_report(spark, d).collect()}
    for c, (prec, rec, f1, sup, *_rest) in rows.items():
        assert (got[c]["precision"], got[c]["recall"], got[c]["f1"], got[c]["support"]) == \
            pytest.approx((prec, rec, f1, sup)), c
    tp = sum(v[4] for v in rows.values())
    fp = sum(v[5] for v in rows.values())
    fn = sum(v[6] for v in rows.values())
    assert got["micro avg"]["precision"] == pytest.approx(tp / (tp + fp))
    assert got["micro avg"]["recall"] == pytest.approx(tp / (tp + fn))
    assert got["macro avg"]["f1"] == pytest.approx(sum(v[2] for v in rows.values()) / len(rows))
    total = sum(v[3] for v in rows.values())
    assert got["weighted avg"]["recall"] == pytest.approx(sum(v[1] * v[3] for v in rows.values()) / total)
    assert got["weighted avg"]["support"] == total


def _finite_numbers(line):
    import math
    parts = line.split()
    try:
        values = [float(p) for p in parts]
    except ValueError:
        return None
    return values if all(math.isfinite(v) for v in values) else None


def test_audit_equals_python(spark):
    d = data_dir("odd")
    ann = [r.asDict() for r in annotations(spark, d).collect()]
    vocab = sorted({r["category"] for r in ann if r["split"] == "train" and r["category"] is not None})
    index = {c: i for i, c in enumerate(vocab)}
    expected = {}
    for r in sorted(ann, key=lambda r: (r["entry_id"], -1 if r["obj_pos"] is None else r["obj_pos"])):
        corners = (r["bbox_x1"], r["bbox_y1"], r["bbox_x2"], r["bbox_y2"])
        if r["category"] not in index or None in corners:
            continue
        x1, y1, x2, y2 = corners
        expected.setdefault((r["split"], r["image_id"]), []).append(
            ((x1 + x2) / 2 / 1280, (y1 + y2) / 2 / 720, (x2 - x1) / 1280, (y2 - y1) / 720))
    files = {r["path"]: r["content"] for r in read_table(spark, d, "yolo_label_files").collect()}
    image_paths = {r["path"] for r in read_table(spark, d, "image_files").collect()}

    def corners(cx, cy, w, h):
        return (int((cx - w / 2) * 1280), int((cy - h / 2) * 720), int((cx + w / 2) * 1280), int((cy + h / 2) * 720))

    want = {}
    for (split, image_id), boxes in expected.items():
        image_path = f"/data/roadcam/images/all/{split}/{image_id}"
        label_path = image_path.replace("images", "labels").replace(".jpg", ".txt")
        if label_path not in files:
            want[(split, image_id)] = ("missing_label", None, len(boxes), None)
            continue
        lines = [line.strip() for line in files[label_path].split("\n") if line.strip()]
        parsed = [_finite_numbers(line) for line in lines]
        if image_path not in image_paths:
            status = "missing_image"
        elif any(p is None or len(p) != 5 for p in parsed):
            status = "unreadable"
        elif len(lines) != len(boxes):
            status = "count_mismatch"
        else:
            status = "ok"
        err = None
        if status == "ok":
            err = max(max(abs(a - b) for a, b in zip(corners(*p[1:]), corners(*e))) for p, e in zip(parsed, boxes))
        want[(split, image_id)] = (status, len(lines), len(boxes), err)
    got = {(r["split"], r["image_id"]): (r["status"], r["label_lines"], r["expected_lines"], r["max_pixel_error"])
           for r in export.audit_yolo_export(spark, d).collect()}
    assert got == want


def test_training_examples_and_batches_laws(spark):
    import tempfile

    d = data_dir("sf0.01")
    examples = images.training_examples(spark, d, out_dir=tempfile.mkdtemp(prefix="ex-"))
    # Every indexed train box whose image decodes gives one example.
    valid_paths = {r["path"] for r in images.read_images(spark, d).collect() if r["valid"]}
    enriched_rows = indexed_boxes(enriched(spark, d)).where(F.col("split") == "train").collect()
    want = {(r["entry_id"], r["obj_pos"]) for r in enriched_rows
            if f"/data/roadcam/images/all/train/{r['image_id']}" in valid_paths
            and None not in (r["center_x"], r["width"])}
    got_rows = examples.collect()
    assert {(r["entry_id"], r["obj_pos"]) for r in got_rows} == want
    assert all(len(r["box"]) == 4 and r["image"] for r in got_rows)
    out = tempfile.mkdtemp(prefix="batches-")
    batches = images.assign_batches(spark, d, batch_size=16, shuffle=True, seed=3, out_dir=out).collect()
    n = len(batches)
    assert n == len(want)
    positions = sorted(r["batch"] * 16 + r["slot"] for r in batches)
    assert positions == list(range(n))
    for number in (0, (n - 1) // 16):  # each batch has a file of its own, in the order of its slots
        shard = spark.read.parquet(f"{out}/shards/batch-{number:012d}.parquet").collect()
        assert [(r["entry_id"], r["obj_pos"], number, r["slot"]) for r in shard] == sorted(
            (tuple(r) for r in batches if r["batch"] == number), key=lambda r: r[3])
        assert all(r["image"] and len(r["box"]) == 4 for r in shard)
    assert spark.read.parquet(f"{out}/shards").count() == n
    again = images.assign_batches(spark, d, batch_size=16, shuffle=True, seed=3, out_dir=tempfile.mkdtemp()).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, batches))
    ordered = images.assign_batches(spark, d, batch_size=16, shuffle=False, out_dir=tempfile.mkdtemp()).collect()
    keys = sorted((r["entry_id"], r["obj_pos"]) for r in ordered)
    by_pos = sorted(ordered, key=lambda r: (r["batch"], r["slot"]))
    assert [(r["entry_id"], r["obj_pos"]) for r in by_pos] == keys


def test_attach_predictions_equals_python(spark):
    d = data_dir("odd")
    ann = [r.asDict() for r in annotations(spark, d).where(F.col("split") == "val").collect()]
    preds = [r.asDict() for r in evaluate.predictions(spark, d, "val_best").valid.collect()]
    ids = {r["image_id"] for r in ann}
    want = {}
    for i in ids:
        truth = sorted((r for r in ann if r["image_id"] == i and r["obj_pos"] is not None),
                       key=lambda r: (r["entry_id"], r["obj_pos"]))
        pl = sorted((p for p in preds if p["image_id"] == i), key=lambda p: p["line_no"])
        want[i] = ([(r["category"], r["bbox_x1"], r["bbox_y1"], r["bbox_x2"], r["bbox_y2"]) for r in truth],
                   [(p["line_no"], p["category"], p["bbox_x1"], p["bbox_y1"], p["bbox_x2"], p["bbox_y2"],
                     p["pred_conf"]) for p in pl])
    got = {r["image_id"]: ([tuple(t) for t in r["truth"]], [tuple(p) for p in r["predictions"]])
           for r in evaluate.attach_predictions(spark, d).collect()}
    assert got == want
