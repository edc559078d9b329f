"""Drawing on RGB arrays: box outlines, class names and grid sheets (NumPy only)."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Outline colours by layer name.
COLOURS = {"green": (0, 255, 0), "red": (255, 0, 0), "blue": (0, 0, 255), "yellow": (255, 255, 0)}

# Letters of 3 x 5 dots, row by row; names are drawn in capitals.
GLYPHS = {
    " ": "000 000 000 000 000", "-": "000 000 111 000 000", "?": "110 001 010 000 010",
    "0": "111 101 101 101 111", "1": "010 110 010 010 111", "2": "110 001 010 100 111",
    "3": "110 001 010 001 110", "4": "101 101 111 001 001", "5": "111 100 110 001 110",
    "6": "011 100 111 101 111", "7": "111 001 010 010 010", "8": "111 101 111 101 111",
    "9": "111 101 111 001 110",
    "A": "010 101 111 101 101", "B": "110 101 110 101 110", "C": "011 100 100 100 011",
    "D": "110 101 101 101 110", "E": "111 100 110 100 111", "F": "111 100 110 100 100",
    "G": "011 100 101 101 011", "H": "101 101 111 101 101", "I": "111 010 010 010 111",
    "J": "001 001 001 101 010", "K": "101 101 110 101 101", "L": "100 100 100 100 111",
    "M": "101 111 111 101 101", "N": "110 101 101 101 101", "O": "010 101 101 101 010",
    "P": "110 101 110 100 100", "Q": "010 101 101 110 011", "R": "110 101 110 101 101",
    "S": "011 100 010 001 110", "T": "111 010 010 010 010", "U": "101 101 101 101 111",
    "V": "101 101 101 101 010", "W": "101 101 111 111 101", "X": "101 101 010 101 101",
    "Y": "101 101 010 010 010", "Z": "111 001 010 100 111",
}


def text_dots(text: str) -> np.ndarray:
    """The dots of a line of text as a (5, 4 x letters) boolean array."""
    letters = [np.array([[dot == "1" for dot in row + "0"] for row in GLYPHS.get(c, GLYPHS["?"]).split()])
               for c in text.upper()]
    return np.hstack(letters) if letters else np.zeros((5, 0), dtype=bool)


@lru_cache(maxsize=1024)
def _scaled_dots(text: str, scale: int) -> np.ndarray:
    """The dots of a name in image pixels; a data set has few names and many boxes."""
    return np.kron(text_dots(text), np.ones((scale, scale), dtype=bool))


def draw_name(rgb: np.ndarray, x: float, y: float, text: str, colour=(255, 0, 0), scale: int = 2) -> None:
    """Write ``text`` in place above the point (x, y), or below it at the
    image's upper edge; what lies outside the image is cut."""
    dots = _scaled_dots(text, scale)
    h, w, _ = rgb.shape
    left = max(0, min(w - 1, int(x)))
    top = int(y) - dots.shape[0] - 1
    top = min(h, top if top >= 0 else max(0, int(y)) + scale + 1)
    area = rgb[top:top + dots.shape[0], left:left + dots.shape[1]]
    area[dots[:area.shape[0], :area.shape[1]]] = colour


def draw_box(rgb: np.ndarray, x1: float, y1: float, x2: float, y2: float, colour=(255, 0, 0),
             thickness: int = 2) -> None:
    """Draw a rectangle outline in place; corners are clipped to the image."""
    h, w, _ = rgb.shape
    if any(v is None or v != v for v in (x1, y1, x2, y2)):
        return
    xa, xb = sorted((int(x1), int(x2)))
    ya, yb = sorted((int(y1), int(y2)))
    xa, xb = max(0, min(w - 1, xa)), max(0, min(w - 1, xb))
    ya, yb = max(0, min(h - 1, ya)), max(0, min(h - 1, yb))
    t = max(1, thickness)
    rgb[ya:min(h, ya + t), xa:xb + 1] = colour
    rgb[max(0, yb - t + 1):yb + 1, xa:xb + 1] = colour
    rgb[ya:yb + 1, xa:min(w, xa + t)] = colour
    rgb[ya:yb + 1, max(0, xb - t + 1):xb + 1] = colour


def draw_boxes(rgb: np.ndarray, boxes, frame=(1280, 720), thickness: int = 2) -> np.ndarray:
    """A copy of ``rgb`` with each box and its class name drawn.  Boxes are
    (x1, y1, x2, y2, colour name, class name or None) in ``frame`` pixels and
    are scaled to the image size."""
    out = rgb.copy()
    add_boxes(out, boxes, frame, thickness)
    return out


def add_boxes(rgb: np.ndarray, boxes, frame=(1280, 720), thickness: int = 2) -> None:
    """``draw_boxes`` in place, so that a long list can be drawn piece by piece."""
    sx = rgb.shape[1] / frame[0]
    sy = rgb.shape[0] / frame[1]
    for x1, y1, x2, y2, colour, name in boxes:
        if any(v is None or v != v for v in (x1, y1, x2, y2)):
            continue
        rgb_colour = COLOURS.get(colour, (255, 0, 0))
        draw_box(rgb, x1 * sx, y1 * sy, x2 * sx, y2 * sy, rgb_colour, thickness)
        if name:
            draw_name(rgb, min(x1, x2) * sx, min(y1, y2) * sy, name, rgb_colour)


def tile(images: list[np.ndarray], per_row: int = 4, gap: int = 2) -> np.ndarray:
    """Grid sheet of RGB images, ``per_row`` per row, on a white background."""
    if not images:
        return np.full((1, 1, 3), 255, dtype=np.uint8)
    cell_h = max(i.shape[0] for i in images)
    cell_w = max(i.shape[1] for i in images)
    rows = (len(images) + per_row - 1) // per_row
    cols = min(per_row, len(images))
    sheet = np.full((rows * (cell_h + gap) + gap, cols * (cell_w + gap) + gap, 3), 255, dtype=np.uint8)
    for k, img in enumerate(images):
        r, c = divmod(k, per_row)
        y = gap + r * (cell_h + gap)
        x = gap + c * (cell_w + gap)
        sheet[y:y + img.shape[0], x:x + img.shape[1]] = img
    return sheet
