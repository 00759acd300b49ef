"""Site-specific mappings for ad field labels and the terms used in field values."""

from collections.abc import Mapping, Sequence

# Maps each field to its source page labels. The last one present on a page takes precedence.
Labels = Mapping[str, Sequence[str]]
# Maps each field to its term replacements, which are applied in order.
Vocabulary = Mapping[str, Mapping[str, str]]

# The Greek site's labels, exactly as they appear in trimmed page cells.
GREEK_LABELS: Labels = {
    "code": ["Κωδ. Αγγελίας"],
    "report_code": ["Κωδ. Αναφοράς"],
    "transaction": ["Τύπος"],
    "type": ["Κατηγορία"],
    "location": ["Περιοχή"],
    "area": ["Εμβαδόν", "Εμβαδό (τ.μ.):"],
    "price": ["Τιμή"],
    "price_per_sqm": ["Τιμή / τ.μ"],
    "stone": ["Τύπος Ακινήτου:"],
    "type_of_type": ["Είδος γκαρσονιέρας:", "Είδος Κατοικίας:", "Είδος Μονοκατοικίας:"],
    "floor": ["Όροφος:"],
    "bedrooms": ["Υπνοδωμάτια:"],
    "bathrooms": ["Μπάνια:"],
    "wc": ["WC:"],
    "heating": ["Τύπος Θέρμανσης:"],
    "energy_performance_index": ["Δείκτης ενεργειακής απόδοσης:"],
    "orientation": ["Προσανατολισμός:"],
    "view": ["Θέα:"],
    "other": ["Άλλα Χαρακτηριστικά:"],
    "upload_date": ["Ανανεώθηκε:", "Δημοσιεύτηκε:"],
    "available_date": ["Διαθέσιμο από:"],
    "visits": ["Επισκέψεις:"],
    "condition": ["Κατάσταση:"],
    "construction_year": ["Έτος κατασκευής:"],
    "renovation_year": ["Έτος ανακαίνισης:"],
}

# The Greek site's categories, named floors and month abbreviations. The English spellings match
# the values in existing listings tables, so they must not be corrected.
GREEK_VOCABULARY: Vocabulary = {
    "transaction": {"Ενοικίαση": "Rent", "Πώληση": "Sale"},
    "orientation": {
        "Διαμπερές": "Duplex",
        "Γωνιακό": "Corner",
        "Προσόψεως": "Facade",
        "Εσωτερικό": "Interior",
    },
    "type": {
        "Γκαρσονιέρες": "Studio",
        "Μονοκατοικίες - Αυτόνομα κτίρια": "Condo",
        "Μεγάλα Διαμερίσματα": "Bigger Appartment",
        "Δυάρια": "Two Room",
        "Τριάρια": "Three Room",
        "Εξοχικές Κατοικίες": "Cottage",
    },
    "type_of_type": {
        "Οροφοδιαμέρισμα": "Condo",
        "Μεζονέτα": "Maisonette",
        "Δίχωρη": "Two Room",
        "Μονόχωρη": "One Room",
        "Κτίριο": "Building",
        "Βίλλα": "Villa",
        "Ρετιρέ": "Penthouse",
        "Δώμα": "Penthouse",
    },
    "heating": {"Κεντρική Θέρμανση": "Central", "Αυτόνομη Θέρμανση": "Independent"},
    "view": {
        "Απεριόριστη θέα": "Unrestricted",
        "Θέα θάλασσα": "Sea",
        "Θέα βουνό": "Mountain",
        "Θέα δάσος": "Forest",
    },
    "condition": {
        "Άριστη Κατάσταση": "Excellent",
        "Ανακαινισμένο": "Renovated",
        "Καλή Κατάσταση": "Good",
        "Νεόδμητο": "Newly Built",
        "Νεοδόμητο": "Newly Built",
        "Χρήζει Ανακαίνισης": "Needs Renovation",
        "Ημιτελές": "Unfinished",
        "Υπό Κατασκευή": "Under Construction",
    },
    "stone": {
        "Διατηρητέο": "Preserved",
        "Πετρόκτιστο": "Stone Built",
        "Νεοκλασικό": "Neoclassical",
        "Προκατασκευή": "Prefab",
        "Λυόμενο": "Prefab",
        "Νεόκτιστο": "Newly Built",
        "Loft": "Loft",
    },
    "floor": {
        "Υπόγειο": "-1",
        "Ισόγειο": "0",
        "Ημιώροφος": "0.5",
        "Ημιυπόγειο": "-0.5",
        "Υπερυψωμένο": "0",
    },
    "month": {
        "Ιαν": "Jan",
        "Φεβ": "Feb",
        "Μαρ": "Mar",
        "Απρ": "Apr",
        "Μαη": "May",
        "Μάι": "May",
        "Μαϊ": "May",
        "Ιουν": "Jun",
        "Ιούν": "Jun",
        "Ιουλ": "Jul",
        "Ιούλ": "Jul",
        "Αυγ": "Aug",
        "Αύγ": "Aug",
        "Σεπ": "Sep",
        "Οκτ": "Oct",
        "Νοε": "Nov",
        "Νοέ": "Nov",
        "Δεκ": "Dec",
    },
}

# Markers with a fixed meaning inside field values.
NEGOTIABLE_MARKER = "Συζητήσιμη"
TODAY_MARKER = "σήμερα"
ORDINAL_SUFFIX = "ος"

# Transaction types for wanted ads and property exchanges.
NON_OFFER_TRANSACTIONS = ("Ζήτηση για Ενοικίαση", "Ζήτηση για Αγορά", "Ανταλλαγή")

# Characters to trim from both ends of a cell, as in "(€ 1.200).".
CELL_TRIM_CHARS = "(,.)€ \n"

# Energy grades by rank. Advertisers also type Latin Z and H for the Greek letters they resemble.
GREEK_ENERGY_GRADES = "ΑΒΓΔΕΖΗΘ"
LATIN_ENERGY_GRADES = "ABCDEFGH"
HOMOGLYPH_ENERGY_GRADES = {"Z": "F", "H": "G"}
ENERGY_PHRASES = {"Εξαιρείται": "Excluded", "Έκδοση σε εξέλιξη": "In progress"}
