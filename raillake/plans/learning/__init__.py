"""Weekly service frequency prediction: dataset preparation, exploratory analysis, training and scoring."""
