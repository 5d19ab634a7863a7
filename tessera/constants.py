"""Domain constants shared by the vehicle and sentiment jobs."""

# Detector class ids of the four vehicle classes and their names, in message order.
VEHICLE_CLASSES = {2: "car", 5: "bus", 7: "truck", 3: "motorbike"}
VEHICLE_NAMES = ["car", "bus", "truck", "motorbike"]

# Default frame sampling stride: every fifth decoded frame is detected and published.
FRAME_STRIDE = 5

# Aspects scored for every review, in storage order.
ASPECTS = ["price", "shipping", "outlook", "quality", "size", "shop_service", "general", "others"]

# Sentiment names by training class id: 0 NEG, 1 NEU, 2 POS.
CLASS_NAMES = ["NEG", "NEU", "POS"]
SENTIMENTS = ["POS", "NEU", "NEG"]

# Raw label value to class id; any other integer maps to NEU (1).
RAW_LABEL_TO_CLASS = {-1: 0, 0: 1, 1: 2, 2: 2}
DEFAULT_CLASS = 1

# Tokens a CSV reader treats as a missing value.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# White space stripped from both ends of review text: Python's str.strip() set,
# which leaves the zero-width space U+200B alone.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Review tokenisation limit and training settings of the challenger trainer.
MAX_TOKENS = 64
TRAIN_SAMPLE_RATE = 0.1
SEED = 42
EPOCHS = 1
BATCH_SIZE = 4
LEARNING_RATE = 2e-5
WEIGHT_DECAY = 0.01

# Dashboard windows: the most recent count rows and the sentiment sample size.
RECENT_ROWS = 500
SENTIMENT_SAMPLE_ROWS = 300

# Streaming defaults of the two consumers.
FRAME_TRIGGER = "10 seconds"
FRAME_MAX_OFFSETS = 50
REVIEW_TRIGGER = "5 seconds"
REVIEW_MAX_OFFSETS = 5
REVIEW_IDLE_STOP_SECONDS = 120

# Topics.
FRAME_TOPIC = "vehicle-frames"
REVIEW_TOPIC = "absa-reviews"
MAX_FRAME_MESSAGE_BYTES = 10 * 1024 * 1024

# Encoder vector width of the sentiment heads.
VECTOR_WIDTH = 32
