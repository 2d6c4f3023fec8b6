"""Default parameters of the standard reports."""

# Countries excluded from the country-aware reports: the directory's
# misspelling of Kenya.
DENYLIST = ("enya",)

# Year shown by the monthly trend and the timelines.
REPORT_YEAR = 2021

# Products charted by the product-popularity report.
TREND_PRODUCTS = (
    "Mop",
    "Cutting board",
    "USB hub",
    'Notebook, A5 "dot grid"',
    "Crème brûlée torch",
)

# Years of the yearly popularity layer: 2010 to 2022 without 2020.
TREND_YEARS = tuple(y for y in range(2010, 2023) if y != 2020)

# Product and month of the single-slice mean.
SLICE_PRODUCT = "Mop"
SLICE_MONTH = 1

# Rows shown by a timeline preview.
PREVIEW_ROWS = 20

# Products listed per category by the best-seller ranking.
TOP_K = 10

# Years of the category growth series.
GROWTH_YEARS = tuple(range(2010, 2023))

# Idle time that ends a shopping session, in minutes.
SESSION_GAP_MINUTES = 30

# Customers two products must share to be reported as a co-purchase pair.
MIN_PAIR_CUSTOMERS = 3

# Synthetic order generation: orders per directory customer, seed, error
# rate and the time range of order times.
GENERATED_ORDERS_PER_CUSTOMER = 100
GENERATION_SEED = 42
ERROR_RATE = 0.15
GENERATION_START = "2010-01-01 00:00:00.001"
GENERATION_END = "2023-01-01 00:00:00"

# Heavy-hitter support (share of all units).
HEAVY_HITTER_SUPPORT = 0.02

# Bernoulli sample of the sampled category report: fraction and seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42

# PageRank damping of the co-purchase graph.
RANK_DAMPING = 0.85

# Lateness allowance of the streaming windows, in hours.
LATENESS_HOURS = 24

# Failure-spike alert: minimum attempts in a storefront-hour and failure rate.
SPIKE_MIN_ATTEMPTS = 10
SPIKE_THRESHOLD = 0.5

# Product recommendations: how many for each customer, learned from orders before this time.
RECOMMENDED_PRODUCTS = 5
RECOMMENDATION_CUTOFF = "2022-01-01 00:00:00"

# Lengths of the ranges of dates whose active customers are shown: week, four weeks, year.
ACTIVE_DAYS = (7, 28, 365)
