"""Lead staging: cost per lead, won, lost and open opportunity value, and campaign ROI."""
