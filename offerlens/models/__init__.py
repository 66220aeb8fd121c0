"""Models trained on and applied to the tables. Feature engineering, training and scoring all run on Spark."""
