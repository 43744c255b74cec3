"""Default analysis settings. Each can be overridden through an operator argument."""

from datetime import date

SEED = 42

# Features use purchases before the cutoff; the target is spend on or after it.
CUTOFF = date(2011, 6, 1)
BACKTEST_CUTOFFS = (
    date(2010, 12, 1),
    date(2011, 3, 1),
    date(2011, 6, 1),
    date(2011, 9, 1),
)
BACKTEST_MONTHS = 3

# Exploratory analysis.
HISTOGRAM_BINS = 100
TOP_COUNTRIES = 10
SAMPLE_LINES = 5000
PREVIEW_ROWS = 5

# Segmentation.
SEGMENTS = 4
SWEEP_SEGMENTS = tuple(range(2, 11))
KMEANS_STARTS = 10
K_DISTANCE_NEIGHBORS = 12
DBSCAN_RADIUS = 0.8
DBSCAN_MIN_POINTS = 5
DENDROGRAM_DEPTH = 5
DENDROGRAM_GROUP_HEIGHT = 15.0
DENDROGRAM_SAMPLE = 500

# Association rules.
TOP_PRODUCTS = 50
MIN_SUPPORT = 0.03
CATALOG_MIN_SUPPORT = 0.001
MIN_LIFT = 1.5
TOP_RULES = 10
MIN_MARKET_BASKETS = 100

# Model training and evaluation.
TEST_FRACTION = 0.2
FOLDS = 5
LASSO_ALPHAS = (0.0001, 0.001, 0.01, 0.05, 0.1, 0.5, 1.0)
RIDGE_ALPHA = 1.0
BOOTSTRAP_RESAMPLES = 1000
CONFIDENCE = 0.95
