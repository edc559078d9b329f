"""Plain-Python models of the matching and scoring rules, used as test oracles."""

from __future__ import annotations


def iou(a, b):
    """IoU of (x1, y1, x2, y2) boxes: overlap sides clamped at 0, areas not;
    0 when the union is not positive; None when a corner is None."""
    if any(v is None for v in (*a, *b)):
        return None
    iw = max(min(a[2], b[2]) - max(a[0], b[0]), 0.0)
    ih = max(min(a[3], b[3]) - max(a[1], b[1]), 0.0)
    inter = iw * ih
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return inter / union if union > 0 else 0.0


def match_file_order(preds, truth, threshold):
    """preds: (image_id, line_no, category, box); truth: (image_id, entry_id,
    obj_pos, category, box).  Predictions in line order; each takes its best
    same-class box (ties to the lowest (entry_id, obj_pos)) if IoU >= threshold
    and the box is free, with no fallback.  Returns {(image_id, line_no): (entry_id, obj_pos) or None}."""
    taken = set()
    out = {}
    for image_id, line_no, category, box in sorted(preds, key=lambda p: (p[0], p[1])):
        best = None
        for t_img, eid, opos, t_cat, t_box in truth:
            if t_img != image_id or t_cat != category:
                continue
            v = iou(box, t_box)
            if v is None:
                continue
            if best is None or v > best[0] or (v == best[0] and (eid, opos) < best[1]):
                best = (v, (eid, opos))
        if best is not None and best[0] >= threshold and best[1] not in taken:
            taken.add(best[1])
            out[(image_id, line_no)] = best[1]
        else:
            out[(image_id, line_no)] = None
    return out


def match_greedy(preds, truth, threshold, by_class=True):
    """preds: (image_id, line_no, category, conf, box).  By confidence
    descending (ties line_no) within image (and class), each takes the free
    box of highest IoU >= threshold (ties lowest (entry_id, obj_pos))."""
    taken = set()
    out = {}
    for image_id, line_no, category, conf, box in sorted(preds, key=lambda p: (p[0], -p[3], p[1])):
        best = None
        for t_img, eid, opos, t_cat, t_box in truth:
            if t_img != image_id or (by_class and t_cat != category) or (eid, opos) in taken:
                continue
            v = iou(box, t_box)
            if v is None or v < threshold:
                continue
            if best is None or v > best[0] or (v == best[0] and (eid, opos) < best[1]):
                best = (v, (eid, opos))
        out[(image_id, line_no)] = best[1] if best else None
        if best:
            taken.add(best[1])
    return out


def nms(rows, threshold):
    """rows: (group, line_no, conf, box); greedy by conf desc, line_no."""
    kept = {}
    for g, ln, conf, box in sorted(rows, key=lambda r: (r[0], -r[2], r[1])):
        others = kept.setdefault(g, [])
        if all((iou(box, k) or 0.0) < threshold for k in others):
            others.append(box)
            kept[g] = others
            yield (g, ln)


def average_precision_101(hits_by_conf, npos):
    """hits_by_conf: list of 0/1 in falling-confidence order."""
    if npos == 0:
        return None
    tp = 0
    points = []
    for k, h in enumerate(hits_by_conf, start=1):
        tp += h
        points.append((tp / npos, tp / k, tp))
    total = 0.0
    for i in range(101):
        best = 0.0
        for _recall, precision, cum_tp in points:
            if cum_tp * 100 >= i * npos:
                best = max(best, precision)
        total += best
    return total / 101
