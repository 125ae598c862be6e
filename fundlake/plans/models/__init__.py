"""Models trained on portfolio data: investor segmentation, fund recommendations and grade prediction."""
