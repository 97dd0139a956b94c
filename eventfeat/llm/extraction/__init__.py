"""Extract the main text of web pages by classifying a flat list of their text blocks."""
