"""Constants of the road-scene data set layout.

All of them are defaults of function arguments; jobs never hard-code them."""

# Storage root under which images/, labels/ and runs/ live.
DATA_ROOT = "/data/roadcam"

# Every image is assumed to be a 1280 x 720 frame until measured.
IMG_WIDTH = 1280
IMG_HEIGHT = 720

# The 13 current detector classes, in alphabetical order (class id 0 to 12).
CURRENT_CLASSES = (
    "bicycle", "bus", "car", "motorcycle", "other person", "other vehicle",
    "pedestrian", "rider", "traffic light", "traffic sign", "trailer", "train", "truck",
)

# Name given to a class index that the class manifest does not list.
UNKNOWN_CLASS = "Unknown"

SPLITS = ("train", "val")
