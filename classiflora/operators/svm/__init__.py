"""Training, calibration and scoring for the RBF-kernel support vector classifier."""
