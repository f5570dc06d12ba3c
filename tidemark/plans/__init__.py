"""Jobs: the churn, climate, sales, RFM, segmentation and forecast analyses, each a function of (spark, data folder)."""
