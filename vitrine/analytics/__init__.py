"""Models, reports and analyses over cleaned products."""
